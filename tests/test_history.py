"""Facts as of a past day and the dashboard extract, checked against
brute-force pandas computations on the smallest tables."""

import datetime as dt

import pandas as pd

from casegrid.operators import replies
from casegrid.operators.dimension_rows import dim_complaints_rows
from casegrid.plans import history, jobs
from casegrid.sources.schemas import OPERATIONAL_TABLES
from casegrid.sources.tables import read_tables
from tests.helpers import data_dir


def newest(rows, key, time, tie):
    return rows.sort_values([time, tie]).drop_duplicates(key, keep="last")


def test_facts_as_of_a_day(spark):
    src = data_dir("sf0.001")
    tables = read_tables(spark, src, [*OPERATIONAL_TABLES, "complaint_versions", "news_like_counts"])
    end = pd.Timestamp("2024-04-01")
    pdf = {n: pd.read_parquet(f"{src}/{n}.parquet") for n in tables}
    v = pdf["complaint_versions"]
    c = newest(v[v.recorded_at < end], "complaint_id", "recorded_at", "version_id")
    s = pdf["complaint_processes"]
    s = s[~(s.created_at >= end)]
    joined = s.merge(c[["complaint_id", "user_id"]], on="complaint_id")
    joined = joined[joined.user_id.isin(pdf["users"].id) & joined.admin_id.isin(pdf["admins"].id)]
    got = history.facts_as_of_day(tables, dt.date(2024, 3, 31)).collect()
    complaints = [r for r in got if r.fact == "complaint"]
    assert complaints and sorted(r.row_id for r in complaints) == sorted(joined["id"].tolist())
    assert {(r.total_complaints, r.sum_deleted) for r in complaints} == {(len(c), int(c.deleted_at.notna().sum()))}
    assert {r.updated_at for r in got} == {dt.datetime(2024, 3, 31)}
    n = pdf["news"]
    n = n[~(n.created_at >= end)]
    news = [r for r in got if r.fact == "news"]
    assert sorted(r.row_id for r in news) == sorted(n[n.admin_id.isin(pdf["admins"].id)].id)
    k = pdf["news_like_counts"]
    likes = newest(k[k.counted_at < end], "news_id", "counted_at", "reading_id")[["news_id", "total_likes"]]
    totals = (n.drop(columns="total_likes").merge(likes, left_on="id", right_on="news_id", how="left")
              .merge(pdf["categories"], left_on="category_id", right_on="id").groupby("name").total_likes.sum())
    assert {r.most_followed_category_likes for r in news} == {int(totals.max())}


def test_status_totals_follow_each_complaint(spark):
    src = data_dir("sf0.001")
    v = pd.read_parquet(f"{src}/complaint_versions.parquet")
    got = {(r.day, r.status): (r.complaints, r.deleted) for r in jobs.status_totals_by_day_job(spark, src).collect()}
    days = pd.date_range(v.recorded_at.min().normalize(), v.recorded_at.max().normalize())
    want = {}
    for day in days:
        then = newest(v[v.recorded_at < day + pd.Timedelta(days=1)], "complaint_id", "recorded_at", "version_id")
        for status, rows in then.groupby(then.status.str.lower(), dropna=False):
            want[day.date(), None if pd.isna(status) else status] = (len(rows), int(rows.deleted_at.notna().sum()))
    assert got == want


def test_capped_lookup_is_a_subset(spark):
    src = data_dir("sf0.01")
    full = {tuple(r) for r in jobs.reply_lookup_set_job(spark, src).collect()}
    capped = [tuple(r) for r in jobs.reply_lookup_capped_job(spark, src).collect()]
    assert len(capped) == min(replies.DEFAULT_LOOKUP_CAP, len(full)) == len(set(capped))
    assert set(capped) <= full
    small = replies.reply_lookup_capped(jobs.reply_lookup_set_job(spark, src), 5).collect()
    assert len(small) == 5
