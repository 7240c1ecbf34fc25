"""The complaint change feed: at-least-once delivery of insert, update and
delete changes, ordered per complaint by ``lsn``.

Copies of a change are identical rows, so "newest change per id" is a
``max(struct(lsn, ...))`` aggregate: copies collapse by themselves and the
aggregate combines map-side, so a hot complaint does not overload a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.functions.dates import to_day
from casegrid.functions.ids import ensure_prefix
from casegrid.functions.text import empty_to_null
from casegrid.operators.sequence import neighbour_in_group

IMAGE_COLUMNS = ["user_id", "description", "address", "type", "status", "total_likes",
                 "created_at", "updated_at", "deleted_at"]
FEED_COLUMNS = ["lsn", "op", "commit_ts", "arrived_at", "id", *IMAGE_COLUMNS]
DELETE = "delete"


def feed_dedup(feed: DataFrame) -> DataFrame:
    """One row per lsn with the number of copies delivered."""
    return feed.groupBy("lsn").agg(
        *[F.any_value(c).alias(c) for c in FEED_COLUMNS if c != "lsn"],
        F.count(F.lit(1)).alias("copies"),
    ).select(*FEED_COLUMNS, "copies")


FEED_DEDUP_SQL = """
SELECT lsn, any_value(op) AS op, any_value(commit_ts) AS commit_ts, any_value(arrived_at) AS arrived_at,
       any_value(id) AS id, any_value(user_id) AS user_id, any_value(description) AS description,
       any_value(address) AS address, any_value(type) AS type, any_value(status) AS status,
       any_value(total_likes) AS total_likes, any_value(created_at) AS created_at,
       any_value(updated_at) AS updated_at, any_value(deleted_at) AS deleted_at,
       CAST(count(*) AS BIGINT) AS copies
FROM complaint_feed GROUP BY lsn
"""


def newest_change(feed: DataFrame, extra_keys: list | None = None) -> DataFrame:
    """The greatest-lsn change per id (and ``extra_keys``), deletes included:
    columns id, extra keys, lsn, op and the image columns."""
    keys = [F.col("id"), *(extra_keys or [])]
    packed = F.max(F.struct("lsn", "op", *IMAGE_COLUMNS)).alias("c")
    grouped = feed.groupBy(*keys).agg(packed)
    key_names = [k for k in grouped.columns if k != "c"]
    return grouped.select(*key_names, "c.*")


def complaint_current_state(feed: DataFrame) -> DataFrame:
    """Current state of every complaint the feed knows: the newest change
    decides; a delete removes the complaint, a soft delete keeps it."""
    latest = newest_change(feed)
    return (latest.where(F.col("op") != DELETE)
            .select("id", *IMAGE_COLUMNS, F.col("lsn").alias("last_lsn")))


COMPLAINT_CURRENT_STATE_SQL = """
SELECT id, user_id, description, address, type, status, total_likes, created_at, updated_at, deleted_at,
       lsn AS last_lsn
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM complaint_feed) t
WHERE rn = 1 AND op <> 'delete'
"""


def complaint_history(feed: DataFrame) -> DataFrame:
    """Version history: one row per insert/update change with the interval it
    was current. ``valid_to`` is the commit time of the id's next change of
    any op; a delete closes the version before it and has no row."""
    seq = neighbour_in_group(
        feed.select("id", "lsn", "op", "status", "total_likes", "deleted_at", "commit_ts"),
        key="id", order=["lsn"], carry=["commit_ts"], direction="next", prefix="next_",
        drop_duplicate_positions=True)
    return (seq.where(F.col("op") != DELETE)
            .select("id", "lsn", "status", "total_likes", "deleted_at",
                    F.col("commit_ts").alias("valid_from"),
                    F.col("next_commit_ts").alias("valid_to"),
                    F.col("next_is_none").alias("is_current")))


COMPLAINT_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM complaint_feed),
s AS (SELECT *, lead(commit_ts) OVER (PARTITION BY id ORDER BY lsn) AS valid_to,
             lead(lsn) OVER (PARTITION BY id ORDER BY lsn) AS next_lsn FROM d)
SELECT id, lsn, status, total_likes, deleted_at, commit_ts AS valid_from, valid_to,
       next_lsn IS NULL AS is_current
FROM s WHERE op <> 'delete'
"""


def complaint_daily_versions(feed: DataFrame) -> DataFrame:
    """End-of-day version of each complaint for every commit day it changed,
    in the dimension's shape (normalised id, an empty description as NULL;
    the other columns as in the change's image)."""
    latest = newest_change(feed, [to_day("commit_ts").alias("updated_date")])
    return (latest.where(F.col("op") != DELETE)
            .select(ensure_prefix("id").alias("id"), "updated_date",
                    empty_to_null("description").alias("description"),
                    "address", "type", "total_likes", "created_at", "updated_at", "deleted_at"))


COMPLAINT_DAILY_VERSIONS_SQL = """
SELECT CASE WHEN starts_with(id, 'C-') THEN id ELSE 'C-' || id END AS id,
       d AS updated_date, NULLIF(description, '') AS description, address,
       type, total_likes, created_at, updated_at, deleted_at
FROM (SELECT *, CAST(commit_ts AS DATE) AS d,
             row_number() OVER (PARTITION BY id, CAST(commit_ts AS DATE) ORDER BY lsn DESC) AS rn
      FROM complaint_feed) t
WHERE rn = 1 AND op <> 'delete'
"""


def late_change_days(feed: DataFrame, grace: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Commit days with changes that arrived after the day was closed (next
    midnight plus ``grace``): those day partitions must be rebuilt. Copies
    are counted once through the distinct counts."""
    micros = int((dt.timedelta(days=1) + grace).total_seconds() * 1_000_000)
    closes = F.expr(f"timestampadd(MICROSECOND, {micros}, CAST(to_date(commit_ts) AS TIMESTAMP_NTZ))")
    late = feed.where(F.col("arrived_at") >= closes)
    return (late.groupBy(to_day("commit_ts").alias("day"))
            .agg(F.count_distinct("lsn").alias("late_changes"),
                 F.count_distinct("id").alias("late_ids"),
                 F.max("arrived_at").alias("last_arrival")))


LATE_CHANGE_DAYS_SQL = """
SELECT CAST(commit_ts AS DATE) AS day, CAST(count(DISTINCT lsn) AS BIGINT) AS late_changes,
       CAST(count(DISTINCT id) AS BIGINT) AS late_ids, max(arrived_at) AS last_arrival
FROM complaint_feed
WHERE arrived_at >= CAST(CAST(commit_ts AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 2 HOUR
GROUP BY 1
"""


SNAPSHOT_COLUMNS = ["id", *IMAGE_COLUMNS]


def complaint_snapshot_merge(complaints: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into a complaints snapshot: for ids in the feed the
    newest change decides (delete removes, insert/update replaces or adds);
    other complaints stay. ``source`` tells which side supplied each row.

    Written as anti-join + union rather than a full outer join, so the
    snapshot side is shuffled once and never widened."""
    latest = newest_change(feed)
    from_feed = (latest.where(F.col("op") != DELETE)
                 .select(*SNAPSHOT_COLUMNS, F.lit("feed").alias("source")))
    kept = (complaints.join(latest.select("id"), "id", "left_anti")
            .select(*SNAPSHOT_COLUMNS, F.lit("snapshot").alias("source")))
    return kept.unionByName(from_feed)


COMPLAINT_SNAPSHOT_MERGE_SQL = """
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) rn
                               FROM complaint_feed) t WHERE rn = 1)
SELECT id, user_id, description, address, type, status, total_likes, created_at, updated_at, deleted_at,
       'snapshot' AS source
FROM complaints c WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = c.id)
UNION ALL
SELECT id, user_id, description, address, type, status, total_likes, created_at, updated_at, deleted_at,
       'feed' AS source
FROM latest WHERE op <> 'delete'
"""


def feed_snapshot_reconcile(complaints: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify every id the feed touches against the complaints table:
    'deleted', 'only_in_feed', 'same' or 'differs' (with the number of the nine
    image columns that differ, NULLs equal to NULLs)."""
    latest = newest_change(feed)
    snap = complaints.select("id", *[F.col(c).alias(f"s_{c}") for c in IMAGE_COLUMNS]) \
        .withColumn("_present", F.lit(True))
    joined = latest.join(snap, "id", "left")
    differing = sum((~F.col(c).eqNullSafe(F.col(f"s_{c}"))).cast("int") for c in IMAGE_COLUMNS)
    state = (F.when(F.col("op") == DELETE, F.lit("deleted"))
             .when(F.col("_present").isNull(), F.lit("only_in_feed"))
             .when(differing == 0, F.lit("same"))
             .otherwise(F.lit("differs")))
    return joined.select("id", state.alias("state"),
                         F.when(state == "differs", differing).otherwise(F.lit(0)).alias("differing"))


FEED_SNAPSHOT_RECONCILE_SQL = """
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) rn
                               FROM complaint_feed) t WHERE rn = 1),
j AS (
  SELECT l.id, l.op, c.id IS NOT NULL AS present,
    CAST((l.user_id IS DISTINCT FROM c.user_id) AS INTEGER) + CAST((l.description IS DISTINCT FROM c.description) AS INTEGER)
    + CAST((l.address IS DISTINCT FROM c.address) AS INTEGER) + CAST((l.type IS DISTINCT FROM c.type) AS INTEGER)
    + CAST((l.status IS DISTINCT FROM c.status) AS INTEGER) + CAST((l.total_likes IS DISTINCT FROM c.total_likes) AS INTEGER)
    + CAST((l.created_at IS DISTINCT FROM c.created_at) AS INTEGER) + CAST((l.updated_at IS DISTINCT FROM c.updated_at) AS INTEGER)
    + CAST((l.deleted_at IS DISTINCT FROM c.deleted_at) AS INTEGER) AS diff
  FROM latest l LEFT JOIN complaints c ON c.id = l.id)
SELECT id,
  CASE WHEN op = 'delete' THEN 'deleted' WHEN NOT present THEN 'only_in_feed'
       WHEN diff = 0 THEN 'same' ELSE 'differs' END AS state,
  CAST(CASE WHEN op <> 'delete' AND present AND diff > 0 THEN diff ELSE 0 END AS INTEGER) AS differing
FROM j
"""


SNAPSHOT_SCHEMA = ("id string, user_id bigint, description string, address string, type string, "
                   "status string, total_likes bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
                   "deleted_at timestamp_ntz")


def latest_snapshot_version(spark, root: str) -> int | None:
    """Highest ``version=<n>`` folder under a versioned snapshot table."""
    try:
        versions = (spark.read.schema(SNAPSHOT_SCHEMA + ", version bigint")
                    .option("basePath", root).parquet(root))
    except AnalysisException:
        return None
    return versions.agg(F.max("version")).first()[0]


def read_snapshot(spark, root: str) -> DataFrame:
    """The current version of a versioned snapshot table (partition-pruned to
    the newest ``version=<n>`` folder)."""
    latest = latest_snapshot_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no snapshot version under {root}")
    return (spark.read.schema(SNAPSHOT_SCHEMA + ", version bigint").option("basePath", root).parquet(root)
            .where(F.col("version") == F.lit(latest)).drop("version"))


def merge_feed_into_snapshot(spark, root: str, feed: DataFrame) -> int:
    """Upsert the feed into the versioned complaints snapshot under ``root``:
    the merge of the current version and the feed is written as the next
    version, which readers then see in place of the old one. Writing a new
    version (instead of overwriting the folder being read) keeps the old
    version intact until the new one is complete. Returns the new version."""
    current = latest_snapshot_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no snapshot version under {root}")
    merged = complaint_snapshot_merge(read_snapshot(spark, root), feed).drop("source")
    merged.write.mode("overwrite").parquet(f"{root.rstrip('/')}/version={current + 1}")
    return current + 1
