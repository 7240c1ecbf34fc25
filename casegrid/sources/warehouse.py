"""Warehouse tables on Parquet, published by a load log.

* Facts are snapshots: every load replaces the whole table.
* Dimensions are version logs partitioned by ``updated_date``: a load replaces
  the days it names, empty ones included, and leaves every other day untouched.

Every load writes its rows to a folder of its own,
``<table>/load=<load>[/updated_date=<day>]``. The rows are checked there: a NULL
in a required column or a row from another day rejects the day. Only then one
small file in ``load_log`` names the load as the newest of its days. A load that
fails, is rejected or is killed at any point is never named, so readers go on
with the rows of the load before. Earlier loads stay in place for readers that
have begun; removing old ones is left to the storage's retention rules.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.functions.dates import as_date, date_lit, to_day
from casegrid.sources.schemas import PARTITION_COLUMN, REQUIRED_COLUMNS, WAREHOUSE_SCHEMAS

LOG_SCHEMA = "table_name string, load string, day date, rows bigint, problem string, run string"


class LoadRejected(ValueError):
    """A load was refused; the target table was left unchanged."""


class DayLoad(NamedTuple):
    """What became of one day of a load; ``problem`` is None if it was loaded."""

    day: dt.date | None
    rows: int
    problem: str | None = None


def _table_dir(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per load and day: table_name, load, day (NULL for facts), rows, problem and run."""
    path = _table_dir(root, "load_log")
    try:
        return spark.read.schema(LOG_SCHEMA).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def _new_load() -> str:
    """A name that sorts behind those of earlier loads."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _publish(spark: SparkSession, root: str, table: str, load: str, days: list[DayLoad], run: str | None) -> None:
    """Name the load as the newest of its days, in one file that appears as a whole."""
    rows = spark.createDataFrame([(*day, run) for day in days], "day date, rows bigint, problem string, run string")
    rows.coalesce(1).write.parquet(f"{_table_dir(root, 'load_log')}/table_name={table}/load={load}")


def _newest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """(day, load, rows) of the newest accepted load of each day."""
    newest = F.max(F.struct("load", "rows")).alias("newest")
    return (load_log(spark, root).where((F.col("table_name") == table) & F.col("problem").isNull())
            .groupBy("day").agg(newest).select("day", "newest.*"))


def partition_rows(spark: SparkSession, root: str, tables: list[str]) -> dict[tuple[str, dt.date], int]:
    """Rows in each day's partition now; days that were never loaded are missing."""
    return {(table, r["day"]): r["rows"] for table in tables for r in _newest(spark, root, table).collect()}


def _problems(row, required: list[str]) -> str | None:
    found = [f"NULL in {c}: {row[f'null_{c}']} rows" for c in required if row[f"null_{c}"]]
    if row["off_day"]:
        found.append(f"from another day: {row['off_day']} rows")
    return ", ".join(found) or None


def _written(df: DataFrame, path: str, required: list[str], day_column: str | None) -> list[DayLoad]:
    """Check the rows of a load where they were written, in one pass over the required columns."""
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    off_day = F.lit(0) if day_column is None else F.count_if(~F.coalesce(to_day("updated_at") == F.col(day_column), F.lit(False)))
    counts = [F.count(F.lit(1)).alias("rows"), off_day.alias("off_day"),
              *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required]]
    days = rows.groupBy(PARTITION_COLUMN) if PARTITION_COLUMN in df.columns else rows.groupBy()
    return [DayLoad(r.asDict().get(PARTITION_COLUMN), r["rows"], _problems(r, required)) for r in days.agg(*counts).collect()]


def replace_table(df: DataFrame, root: str, table: str, required: list[str] | None = None) -> int:
    """Replace a whole table; returns rows written. Rejected if a required column holds NULL."""
    load = _new_load()
    path = f"{_table_dir(root, table)}/load={load}"
    df.write.parquet(path)
    [done] = _written(df, path, required or [], None)
    _publish(df.sparkSession, root, table, load, [done], None)
    if done.problem:
        raise LoadRejected(f"load of {table} rejected: {done.problem}")
    return done.rows


def read_whole_table(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """The rows of a table's newest load, none if it was never loaded."""
    newest = _newest(spark, root, table).first()
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{_table_dir(root, table)}/load={newest['load']}")


def write_fact(df: DataFrame, root: str, table: str) -> int:
    """Replace the whole fact table; returns rows written."""
    return replace_table(df, root, table, REQUIRED_COLUMNS.get(table, []))


def read_fact(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_whole_table(spark, root, table, WAREHOUSE_SCHEMAS[table])


def write_dimension_days(df: DataFrame, root: str, table: str, days: list[dt.date] | None = None,
                         refused: dict[dt.date, str] | None = None, check: bool = True,
                         run: str | None = None) -> list[DayLoad]:
    """Replace days of a dimension by the rows of ``df``, which carries ``updated_date``, in one job.

    Replaced are all days in ``df`` and those of ``days``; days without rows
    become empty. ``refused`` names days that the caller rejects, and why; their
    rows are not to be in ``df``. With ``check``, a day with a NULL in a
    required column or a row last updated on another day is rejected too.
    Rejected days keep their earlier rows and stop no other day. A rebalance on
    the day splits busy days over several tasks and packs quiet ones together.
    """
    load, refused = _new_load(), refused or {}
    path = f"{_table_dir(root, table)}/load={load}"
    df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(path)
    required = REQUIRED_COLUMNS.get(table, ["created_at", "updated_at"]) if check else []
    done = {d.day: d for d in _written(df, path, required, PARTITION_COLUMN if check else None)}
    done = {day: DayLoad(day, 0) for day in days or []} | done
    done |= {day: DayLoad(day, 0, problem) for day, problem in refused.items()}
    _publish(df.sparkSession, root, table, load, list(done.values()), run)
    return sorted(done.values())


def write_dimension_day(df: DataFrame, root: str, table: str, day: dt.date | str) -> int:
    """Replace partition ``day`` of a dimension with ``df``; returns rows written.

    ``df`` may carry the partition column; the day replaces it. Rejected when a
    required column holds NULL or a row's ``updated_at`` falls outside the day.
    """
    rows = df.drop(PARTITION_COLUMN).withColumn(PARTITION_COLUMN, date_lit(day))
    [done] = write_dimension_days(rows, root, table, [as_date(day)])
    if done.problem:
        raise LoadRejected(f"load of {table} for {day} rejected: {done.problem}")
    return done.rows


def read_dimension(spark: SparkSession, root: str, table: str,
                   first_day: dt.date | str | None, last_day: dt.date | str | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Chosen columns of a dimension over ``first_day <= updated_date <= last_day``.

    ``first_day`` is mandatory, so that no read scans every day by accident;
    ``last_day`` may be left open. Only the folders of the matching days are
    listed and read.
    """
    if first_day is None:
        raise ValueError(f"a read of {table} needs a first day: refusing to scan all partitions")
    def wanted(day: str) -> Column:
        inside = F.col(day) >= date_lit(first_day)
        return inside if last_day is None else inside & (F.col(day) <= date_lit(last_day))

    newest = _newest(spark, root, table).where(wanted("day") & (F.col("rows") > 0)).collect()
    folder, schema = _table_dir(root, table), WAREHOUSE_SCHEMAS[table]
    names = [part.split()[0] for part in schema.split(",")]
    if not newest:
        return spark.createDataFrame([], schema).select(columns or names)
    paths = [f"{folder}/load={r['load']}/{PARTITION_COLUMN}={r['day'].isoformat()}" for r in newest]
    return (spark.read.schema(schema).option("basePath", folder).parquet(*paths)
            .where(wanted(PARTITION_COLUMN)).select(columns or names))
