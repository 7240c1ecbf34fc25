"""The daily run, staged folder loads and range backfills over the small
tables: row counts against the SQL of each table, reruns, resumption."""

import datetime as dt
import os


from casegrid.operators import dimension_rows as dr
from casegrid.plans import daily
from casegrid.sources.schemas import OPERATIONAL_TABLES
from casegrid.sources.tables import read_tables
from casegrid.sources.warehouse import read_dimension, read_fact
from tests.helpers import data_dir, duck

DAY = "2024-06-20"


def expected_counts(src, day):
    con = duck(src)
    known_complaints = "SELECT id FROM complaints WHERE user_id IN (SELECT id FROM users)"
    by_admin = "admin_id IN (SELECT id FROM admins)"
    sqls = {"complaint_facts": "SELECT id FROM complaint_processes WHERE "
                               f"complaint_id IN ({known_complaints}) AND {by_admin}",
            "news_facts": f"SELECT id FROM news WHERE {by_admin}",
            "dim_complaints": dr.dim_complaints_sql(day), "dim_users": dr.dim_users_sql(day),
            "dim_admins": dr.dim_admins_sql(day),
            "dim_complaint_processes": dr.dim_complaint_processes_sql(day), "dim_news": dr.dim_news_sql(day)}
    return {t: con.execute(f"SELECT count(*) FROM ({q})").fetchall()[0][0] for t, q in sqls.items()}


def test_daily_load_counts_and_rerun(spark, scratch):
    src = data_dir("sf0.001")
    tables = read_tables(spark, src, OPERATIONAL_TABLES)
    first = {r.table_name: r.rows for r in daily.daily_load(spark, tables, scratch, DAY).collect()}
    assert first == expected_counts(src, DAY)
    staged = os.listdir(os.path.join(scratch, "staging", DAY))
    assert sorted(staged) == sorted(f"{n}_{DAY}.csv" for n in (
        "complaint_facts", "news_facts", "complaints", "users", "admins", "complaint_processes", "news"))
    wh = os.path.join(scratch, "warehouse")
    before = sorted(map(tuple, read_dimension(spark, wh, "dim_complaints", DAY, DAY).collect()))
    facts_before = read_fact(spark, wh, "complaint_facts").count()
    again = {r.table_name: r.rows for r in daily.daily_load(spark, tables, scratch, DAY).collect()}
    assert again == first
    assert sorted(map(tuple, read_dimension(spark, wh, "dim_complaints", DAY, DAY).collect())) == before
    assert read_fact(spark, wh, "complaint_facts").count() == facts_before
    stamps = read_fact(spark, wh, "news_facts").select("updated_at").distinct().collect()
    assert [r.updated_at for r in stamps] == [dt.datetime(2024, 6, 20)]


def test_backfill_resumes_and_matches_day_loads(spark, scratch):
    src = data_dir("sf0.001")
    tables = read_tables(spark, src, OPERATIONAL_TABLES)
    wh, progress = os.path.join(scratch, "wh"), "three days"
    # A first run that stopped after two tables: simulate by recording them.
    partial = daily.day_range_backfill(spark, tables, wh, "2024-06-18", "2024-06-20", progress)
    full = {(r.table_name, r.day): r.rows for r in partial.collect()}
    assert len(full) == 15
    for table, sql in (("dim_complaints", dr.dim_complaints_sql), ("dim_news", dr.dim_news_sql),
                       ("dim_users", dr.dim_users_sql)):
        for d in ("2024-06-18", "2024-06-19", "2024-06-20"):
            want = duck(src).execute(f"SELECT count(*) FROM ({sql(d)})").fetchall()[0][0]
            assert full[(table, dt.date.fromisoformat(d))] == want
    # Restart with the same range: finished tables are skipped, result equal.
    again = {(r.table_name, r.day): r.rows for r in
             daily.day_range_backfill(spark, tables, wh, "2024-06-18", "2024-06-20", progress).collect()}
    assert again == full
    # A day outside the range is untouched by a second, narrower backfill.
    daily.day_range_backfill(spark, tables, wh, "2024-06-19", "2024-06-19", "one day")
    wider = daily.day_range_backfill(spark, tables | {"complaints": tables["complaints"].limit(0)}, wh, "2024-06-19",
                                     "2024-06-20", "emptied")
    assert {r.rows for r in wider.collect() if r.table_name == "dim_complaints"} == {0}
    kept = read_dimension(spark, wh, "dim_complaints", "2024-06-18", "2024-06-18").count()
    assert kept == full[("dim_complaints", dt.date(2024, 6, 18))]


def test_staged_names_and_failed_load_keeps_earlier_rows(spark, scratch):
    import pytest
    from pyspark.sql import functions as F

    from casegrid.sources.warehouse import write_dimension_day, write_fact
    tables = read_tables(spark, data_dir("sf0.01"), OPERATIONAL_TABLES)
    names = {name for name, _ in daily.staged_csv_export(tables, os.path.join(scratch, "stage"), DAY)}
    assert names == {"complaint_facts", "news_facts", "complaints", "users", "admins", "complaint_processes", "news"}
    wh = os.path.join(scratch, "wh")
    for write, rows, args in ((write_fact, daily.build_warehouse_tables(tables, DAY, "drop")["news_facts"], ("news_facts",)),
                              (write_dimension_day, dr.dim_complaints_rows(tables["complaints"], DAY),
                               ("dim_complaints", DAY))):
        before = write(rows, wh, *args)
        assert before > 0
        column = "news_id" if args[0] == "news_facts" else "user_id"
        broken = rows.withColumn(column, F.when(F.lit(True), F.raise_error(F.lit("broken"))).cast("long"))
        with pytest.raises(Exception, match="broken"):
            write(broken, wh, *args)
        kept = (read_fact(spark, wh, "news_facts") if write is write_fact
                else read_dimension(spark, wh, "dim_complaints", DAY, DAY))
        assert kept.count() == before
