"""Approximate summaries against exact answers computed in DuckDB."""

import math
import os

from casegrid.operators import approx
from casegrid.plans import jobs
from tests.helpers import data_dir, duck


def test_distinct_estimates_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        src = data_dir(scale)
        exact = dict(duck(src).execute(approx.APPROX_DAILY_COMPLAINANTS_EXACT_SQL).fetchall())
        got = {r.day: r.users_estimate for r in jobs.approx_daily_complainants_job(spark, src).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
        exact = dict(duck(src).execute(approx.APPROX_DISTINCT_REQUESTED_EXACT_SQL).fetchall())
        got = {r.day: r.ids_estimate for r in jobs.approx_distinct_requested_job(spark, src).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_users_thresholds(spark):
    src = data_dir("sf0.01")
    con = duck(src)
    n = con.execute("SELECT count(*) FROM complaints WHERE user_id IS NOT NULL").fetchall()[0][0]
    counts = dict(con.execute("SELECT user_id, count(*) FROM complaints WHERE user_id IS NOT NULL "
                              "GROUP BY 1").fetchall())
    got = {r.user_id: r.complaints_estimate for r in jobs.approx_heavy_users_job(spark, src).collect()}
    assert all(u in got for u, c in counts.items() if c >= 0.01 * n)
    assert all(counts[u] >= 0.009 * n and abs(c - counts[u]) <= 0.001 * n for u, c in got.items())


def test_sample_is_reproducible_and_balanced(spark):
    c = spark.read.parquet(os.path.join(data_dir("sf0.01"), "complaints.parquet"))
    a = sorted(r.id for r in approx.complaint_review_sample(c, 0.1, seed=5).collect())
    b = sorted(r.id for r in approx.complaint_review_sample(c.repartition(7), 0.1, seed=5).collect())
    assert a == b
    n = c.count()
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
