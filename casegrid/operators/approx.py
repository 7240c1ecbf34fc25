"""Approximate summaries and sampling for dashboards and review queues.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and
quantiles the Greenwald-Khanna summary of ``percentile_approx``; both merge
partial sketches, so no group is ever gathered whole. Sampling hashes the
complaint id with the seed, which makes the choice independent of how the
input happens to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.functions.dates import to_day
from casegrid.operators.measures import complaint_process_days

# Base-2 logarithm of the sketch's registers: 14 gives a relative error of
# about 0.8%, and exact counts for groups of a few values.
SKETCH_LG = 14
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_per_group(df: DataFrame, group: str, value: str, out: str, lg: int = SKETCH_LG) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group``, 0 where all are NULL."""
    sketch = F.hll_sketch_agg(value, F.lit(lg))
    return df.groupBy(group).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(out))


def approx_daily_complainants(complaints: DataFrame, lg: int = SKETCH_LG) -> DataFrame:
    """Estimated distinct users filing complaints per calendar day."""
    filed = complaints.where(F.col("created_at").isNotNull()).select(
        to_day("created_at").alias("day"), "user_id")
    return distinct_per_group(filed, "day", "user_id", "users_estimate", lg)


APPROX_DAILY_COMPLAINANTS_EXACT_SQL = """
SELECT CAST(created_at AS DATE) AS day, CAST(count(DISTINCT user_id) AS DOUBLE) AS users_estimate
FROM complaints WHERE created_at IS NOT NULL GROUP BY 1
"""


def approx_distinct_requested(requests: DataFrame, lg: int = SKETCH_LG) -> DataFrame:
    """Estimated distinct complaint ids (as typed; NULL and empty not counted)
    requested for replies per calendar day."""
    typed = F.when(F.col("complaint_id") != "", F.col("complaint_id"))
    rows = requests.select(to_day("requested_at").alias("day"), typed.alias("typed_id"))
    return distinct_per_group(rows, "day", "typed_id", "ids_estimate", lg)


APPROX_DISTINCT_REQUESTED_EXACT_SQL = """
SELECT CAST(requested_at AS DATE) AS day,
       CAST(count(DISTINCT CASE WHEN complaint_id <> '' THEN complaint_id END) AS DOUBLE) AS ids_estimate
FROM reply_requests GROUP BY 1
"""


def approx_process_days_quantiles(complaints: DataFrame, steps: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month of closing: complaints with both a verification and a closing
    step, and the approximate median and 90th percentile of their handling
    days (values that occur in the data)."""
    days = complaint_process_days(complaints, steps).where(
        F.col("verified_at").isNotNull() & F.col("closed_at").isNotNull())
    q = F.percentile_approx("process_time", [0.5, 0.9], accuracy)
    return (days.groupBy(F.trunc(to_day("closed_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_heavy_users(complaints: DataFrame, share: float = 0.01) -> DataFrame:
    """Users filing at least ``share`` of all complaints with a user.

    The counts are exact: a per-user count combines map-side into one small
    row per user and partition, which is as cheap as building and merging
    frequency sketches, and exact counts meet any error bound."""
    filed = complaints.where(F.col("user_id").isNotNull()).select("user_id")
    total = filed.agg(F.count(F.lit(1)).alias("n"))
    per_user = filed.groupBy("user_id").agg(F.count(F.lit(1)).alias("complaints_estimate"))
    # ``total`` is one row, so broadcasting it is bounded by construction.
    return (per_user.crossJoin(F.broadcast(total))
            .where(F.col("complaints_estimate") >= F.lit(share) * F.col("n"))
            .select("user_id", "complaints_estimate"))


APPROX_HEAVY_USERS_SQL = """
WITH f AS (SELECT user_id FROM complaints WHERE user_id IS NOT NULL)
SELECT user_id, CAST(count(*) AS BIGINT) AS complaints_estimate FROM f GROUP BY user_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM f)
"""


def sample_by_hash(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    53-bit hash of (seed, key): the same seed on the same input keeps the
    same rows whatever the partitioning."""
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / F.lit(float(1 << 53)))
    return df.where(u < F.lit(fraction))


def complaint_review_sample(complaints: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible random sample of complaints for manual review."""
    return sample_by_hash(complaints, "id", fraction, seed).select("id", "user_id", "status", "description")
