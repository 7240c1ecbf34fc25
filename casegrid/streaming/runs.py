"""Job functions that run the streaming jobs over a folder of source tables
until the input available now is consumed, and return the target table.

The table file itself is the stream source; in production the same jobs read
a landing folder that the capture process keeps adding files to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casegrid.sources.schemas import SOURCE_SCHEMAS
from casegrid.sources.workspace import new_run_dir
from casegrid.streaming import jobs


# Each batch has a fixed cost, so it takes as many waiting files as fit in this size.
BYTES_PER_BATCH = 1 << 30


def stream_of(spark: SparkSession, source_dir: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """The table as a stream source, whether it is a file or a folder of parts.

    A file source takes folders or patterns only, hence the pattern."""
    return (spark.readStream.schema(SOURCE_SCHEMAS[name])
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{source_dir}/{name}.parque[t]"))


def feed_stream_upsert_run(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "feed_stream_upsert")
    q = jobs.feed_upsert_stream(stream_of(spark, source_dir, "complaint_feed"),
                                f"{root}/complaints_current", f"{root}/_checkpoint")
    q.awaitTermination()
    return jobs.current_state(spark, f"{root}/complaints_current")


def feed_stream_daily_changes_run(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "feed_stream_daily_changes")
    q = jobs.feed_daily_changes_stream(stream_of(spark, source_dir, "complaint_feed"),
                                       f"{root}/changes_by_day", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/changes_by_day")


def stream_status_counts_by_day_run(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream_status_counts")
    q = jobs.step_counts_by_day_stream(stream_of(spark, source_dir, "complaint_processes"),
                                       f"{root}/steps_by_day", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/steps_by_day")
