"""Streaming jobs.

Each job takes a streaming DataFrame (any source: files landing in a folder,
Kafka, ...), a target path and a checkpoint path, and returns the started
``StreamingQuery``. State lives in Spark's state store under the checkpoint,
so restarts neither lose nor double-count input. Targets are written from
``foreachBatch``; a replayed batch rewrites the same output, so writes are
idempotent.

The counting jobs keep their counts in the state store and emit the
complete (aggregated, hence small) result each batch. The upsert job keeps
no streaming state at all: each batch appends, under its own batch folder,
the newest change per complaint it saw, and the current state is the newest
change per complaint over all batch folders (merge on read). A batch's cost
is proportional to the batch, not to the table. For large state in the
counting jobs use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casegrid.operators.feed import DELETE, IMAGE_COLUMNS
from casegrid.operators.replies import OFFICER_REPLY_TEMPLATE, ModelFactory, ReplyTemplate, draft_replies


def _overwrite(target_path: str, shape):
    def write(batch: DataFrame, epoch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(target_path)
    return write


CHANGES = "changes"


def feed_upsert_stream(feed: DataFrame, target_path: str, checkpoint_path: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the complaints table under ``target_path`` current: per id the
    greatest-lsn change wins (late or repeated deliveries never replace a
    newer change); a delete removes the complaint.

    Each micro-batch writes the newest change per id of that batch, deletes
    included, to ``<target>/changes/batch=<id>``; a replayed batch rewrites
    its own folder, so applying a batch twice changes nothing. Read the table
    with :func:`current_state`."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        newest = (batch.groupBy("id").agg(F.max(F.struct("lsn", "op", *IMAGE_COLUMNS)).alias("c"))
                  .select("id", "c.*"))
        newest.write.mode("overwrite").parquet(f"{target_path.rstrip('/')}/{CHANGES}/batch={epoch_id}")

    return (feed.writeStream.option("checkpointLocation", checkpoint_path)
            .foreachBatch(apply)
            .trigger(**(trigger or {"availableNow": True})).start())


BASE = "base"
CHANGE_SCHEMA = ("id string, lsn bigint, op string, user_id bigint, description string, address string, "
                 "type string, status string, total_likes bigint, created_at timestamp_ntz, "
                 "updated_at timestamp_ntz, deleted_at timestamp_ntz")


def _newest_changes(spark: SparkSession, target_path: str) -> DataFrame:
    """Newest change per id (deletes kept as tombstones): the latest compacted
    base, if any, plus the batches written after it."""
    root = target_path.rstrip("/")
    changes = (spark.read.schema(CHANGE_SCHEMA + ", batch bigint").option("basePath", f"{root}/{CHANGES}")
               .parquet(f"{root}/{CHANGES}"))
    try:
        bases = (spark.read.schema(CHANGE_SCHEMA + ", upto bigint").option("basePath", f"{root}/{BASE}")
                 .parquet(f"{root}/{BASE}"))
        latest = bases.agg(F.max("upto")).first()[0]
    except AnalysisException:
        latest = None
    if latest is not None:
        # Partition filters: only the newest base and the batches after it
        # are listed and read.
        base = bases.where(F.col("upto") == F.lit(latest)).drop("upto")
        changes = changes.where(F.col("batch") > F.lit(latest)).drop("batch").unionByName(base)
    else:
        changes = changes.drop("batch")
    newest = changes.groupBy("id").agg(F.max(F.struct("lsn", "op", *IMAGE_COLUMNS)).alias("c"))
    return newest.select("id", "c.*")


def current_state(spark: SparkSession, target_path: str) -> DataFrame:
    """The current complaints table kept by :func:`feed_upsert_stream`: the
    greatest-lsn change per id over all applied batches, deletes removed."""
    return (_newest_changes(spark, target_path).where(F.col("op") != DELETE)
            .select("id", *IMAGE_COLUMNS, F.col("lsn").alias("last_lsn")))


def compact(spark: SparkSession, target_path: str) -> int | None:
    """Fold every batch written so far into a new base snapshot
    ``<target>/base/upto=<last batch>`` (tombstones kept), so that later reads
    skip the folded batches. Run it between stream runs or from another job;
    nothing is deleted. Returns the last folded batch id, or None."""
    root = target_path.rstrip("/")
    batches = (spark.read.schema(CHANGE_SCHEMA + ", batch bigint").option("basePath", f"{root}/{CHANGES}")
               .parquet(f"{root}/{CHANGES}"))
    upto = batches.agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    snapshot = _newest_changes(spark, root).select(*[c.strip().split(" ")[0] for c in CHANGE_SCHEMA.split(",")])
    snapshot.write.mode("overwrite").parquet(f"{root}/{BASE}/upto={upto}")
    return int(upto)


def feed_daily_changes_stream(feed: DataFrame, target_path: str, checkpoint_path: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Distinct changes per commit day and operation. Each lsn is counted
    once however late or often it arrives (the set of seen lsns is kept in
    the state store)."""
    counts = (feed.dropDuplicates(["lsn"])
              .groupBy(F.to_date("commit_ts").alias("day"), "op")
              .agg(F.count(F.lit(1)).alias("changes")))
    return (counts.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(_overwrite(target_path, lambda b: b))
            .trigger(**(trigger or {"availableNow": True})).start())


def step_counts_by_day_stream(steps: DataFrame, target_path: str, checkpoint_path: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Processing steps per day of creation and lower-case status."""
    counts = (steps.groupBy(F.to_date("created_at").alias("day"), F.lower("status").alias("status"))
              .agg(F.count(F.lit(1)).alias("steps")))
    return (counts.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(_overwrite(target_path, lambda b: b))
            .trigger(**(trigger or {"availableNow": True})).start())


ANSWERS = "answers"


def reply_requests_stream(requests: DataFrame, lookup: DataFrame, model_factory: ModelFactory,
                          answers_path: str, replies_path: str, checkpoint_path: str,
                          template: ReplyTemplate = OFFICER_REPLY_TEMPLATE, max_concurrency: int = 8,
                          trigger: dict | None = None) -> StreamingQuery:
    """Answer reply requests as they arrive: one row per request under
    ``answers_path``.

    Each micro-batch resolves its requests against the static ``lookup``
    set, sends only prompts not answered before to the model (replies are
    stored in ``replies_path`` first, so a crash never pays twice for a
    reply already written) and writes its answers to its own batch folder.
    A batch replayed after a restart covers the same requests and rewrites
    the same folder, so no request is answered twice or lost."""
    def answer(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.dropDuplicates(["request_id"])
        (draft_replies(fresh, lookup, model_factory, replies_path, template, max_concurrency)
         .write.mode("overwrite").parquet(f"{answers_path.rstrip('/')}/batch={epoch_id}"))

    return (requests.writeStream.option("checkpointLocation", checkpoint_path)
            .foreachBatch(answer)
            .trigger(**(trigger or {"availableNow": True})).start())


def answers(spark: SparkSession, answers_path: str) -> DataFrame:
    """All answers written by :func:`reply_requests_stream`."""
    return spark.read.schema(ANSWER_SCHEMA).option("basePath", answers_path).parquet(answers_path) \
        .select("request_id", "complaint_id", "found", "complaint", "reply")


ANSWER_SCHEMA = "request_id bigint, complaint_id string, found boolean, complaint string, reply string"

FEED_DAILY_CHANGES_SQL = """
SELECT CAST(commit_ts AS DATE) AS day, op, CAST(count(DISTINCT lsn) AS BIGINT) AS changes
FROM complaint_feed GROUP BY 1, 2
"""

STEP_COUNTS_BY_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS day, lower(status) AS status, CAST(count(*) AS BIGINT) AS steps
FROM complaint_processes GROUP BY 1, 2
"""
