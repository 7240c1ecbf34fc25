"""The daily run and its relatives: landing the sources, staging CSVs,
loading a staged folder, ordered exports and date-range backfills."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from casegrid.functions.dates import as_date, date_lit, day_end, day_start
from casegrid.operators import dimension_rows as dr
from casegrid.operators.quality import invalid_phone_quarantine
from casegrid.plans.dimensions import (
    SOURCE_OF, InvalidPhone, build_dimension, invalid_phone_count, invalid_phone_days,
)
from casegrid.plans.facts import complaint_facts, news_facts
from casegrid.sources.schemas import (
    DIMENSION_TABLES, FACT_TABLES, OPERATIONAL_TABLES, PARTITION_COLUMN, STAGED_NAMES, staged_schema,
)
from casegrid.sources.staged import (
    CSV_OPTIONS, read_staged_csv, route_staged_files, write_staged_csv,
)
from casegrid.sources.tables import read_table, table_path
from casegrid.sources.warehouse import (
    DayLoad, LoadRejected, load_log, partition_rows, write_dimension_day, write_dimension_days, write_fact,
)

WAREHOUSE_TABLES = [*FACT_TABLES, *DIMENSION_TABLES]
log = logging.getLogger(__name__)
# Independent writes of a run are submitted as concurrent Spark jobs: the
# day slices are small, and running them side by side keeps the cluster busy
# while the large fact jobs run.
CONCURRENT_JOBS = 4


def in_parallel(fn, items, max_workers: int = CONCURRENT_JOBS) -> list:
    """Apply ``fn`` to every item from driver threads (each submits its own
    Spark jobs); results keep the order of ``items``, errors propagate."""
    items = list(items)
    if len(items) <= 1 or max_workers <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))


def land_sources(spark: SparkSession, tables: dict[str, DataFrame], landing_root: str,
                 names: list[str] = OPERATIONAL_TABLES) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write each source once, with its declared schema, under ``landing_root``
    and return the landed copies (which every later step reads, so the run
    sees one state and never reads the operational database twice) plus a
    summary: table_name, rows, max_updated_at. Row count and latest update
    are observed during the write, not computed by another scan."""
    def land(name: str):
        df = tables[name]
        has_updated = "updated_at" in df.columns
        obs = Observation(f"landed_{uuid.uuid4().hex}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics.append((F.max("updated_at") if has_updated else F.lit(None).cast("timestamp_ntz"))
                       .alias("max_updated_at"))
        df.observe(obs, *metrics).write.mode("overwrite").parquet(table_path(landing_root, name))
        got = obs.get
        return name, int(got["rows"]), got["max_updated_at"]

    summary = in_parallel(land, names)
    landed = {name: read_table(spark, landing_root, name) for name in names}
    report = spark.createDataFrame(summary, "table_name string, rows bigint, max_updated_at timestamp_ntz")
    return landed, report


def build_warehouse_tables(tables: dict[str, DataFrame], run_date: dt.date | str,
                           on_invalid: str = "drop") -> dict[str, DataFrame]:
    """Lazy plans of all seven warehouse tables for ``run_date``."""
    out = {
        "complaint_facts": complaint_facts(tables["complaints"], tables["complaint_processes"],
                                           tables["users"], tables["admins"], run_date),
        "news_facts": news_facts(tables["news"], tables["categories"], tables["admins"], run_date),
    }
    for table in DIMENSION_TABLES:
        out[table] = build_dimension(table, tables, run_date, on_invalid)
    return out


def _check_phones(tables: dict[str, DataFrame], run_date, on_invalid: str) -> None:
    if on_invalid == "fail":
        for table in ("dim_users", "dim_admins"):
            bad = invalid_phone_count(tables, table, run_date)
            if bad:
                raise InvalidPhone(f"{table}: {bad} invalid phone(s) on {run_date}; nothing written")


def staged_csv_export(tables: dict[str, DataFrame], staging_root: str, run_date: dt.date | str,
                      on_invalid: str = "drop") -> list[tuple[str, int]]:
    """Write the seven tables for ``run_date`` as dated CSVs; returns
    (name, rows) per file. Facts carry no updated_at, dimensions no
    updated_date; an empty table gets a header-only file."""
    _check_phones(tables, run_date, on_invalid)
    built = build_warehouse_tables(tables, run_date, on_invalid)

    def stage(table: str):
        rows = write_staged_csv(built[table], staging_root, table, run_date)
        return STAGED_NAMES[table], rows

    return in_parallel(stage, WAREHOUSE_TABLES)


def staged_folder_load(spark: SparkSession, folder: str, warehouse_root: str,
                       raise_rejections: bool = False) -> list[tuple[str, int]]:
    """Load every routed file of a staged day folder into the warehouse.

    Facts get ``updated_at`` = the file's date at 00:00 and replace their
    table; dimensions replace only the partition of the file's date and are
    rejected (table unchanged) when a row is from another day or a required
    column is NULL. Unrouted files are skipped. A rejected table does not
    stop the others: it is logged and left out of the result (or, with
    ``raise_rejections=True``, all rejections are raised together once the
    other tables are loaded). Returns (table, rows written) per loaded table."""
    routes = route_staged_files(spark, folder).where(F.col("target").isNotNull()).collect()
    routes = sorted(routes, key=lambda r: WAREHOUSE_TABLES.index(r["target"]))

    def load(r):
        table, day = r["target"], r["file_date"]
        df = read_staged_csv(spark, f"{folder.rstrip('/')}/{r['file_name']}", table)
        try:
            if table in FACT_TABLES:
                stamp = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
                return table, write_fact(df.withColumn("updated_at", stamp), warehouse_root, table), None
            rows = write_dimension_day(df.withColumn(PARTITION_COLUMN, date_lit(day)),
                                       warehouse_root, table, day)
            return table, rows, None
        except LoadRejected as exc:
            return table, 0, exc

    done = in_parallel(load, routes)
    rejected = [str(exc) for _, _, exc in done if exc is not None]
    for message in rejected:
        log.warning(message)
    if rejected and raise_rejections:
        raise LoadRejected("; ".join(rejected))
    return [(table, rows) for table, rows, exc in done if exc is None]


def daily_load(spark: SparkSession, tables: dict[str, DataFrame], work_root: str,
               run_date: dt.date | str, on_invalid: str = "drop", land: bool = True,
               raise_rejections: bool = False) -> DataFrame:
    """The whole daily run for ``run_date``.

    1. Land the six sources once under ``<work_root>/landing`` (one state).
    2. Build the two facts and five dimension slices and stage them as CSV
       under ``<work_root>/staging/<d>/<table>_<d>.csv``.
    3. Load the staged folder into ``<work_root>/warehouse``: facts replace
       their tables, dimensions replace partition ``d`` only.
    With ``on_invalid='drop'`` the user and admin rows dropped for an invalid
    phone are written to ``<work_root>/quarantine/updated_date=<d>``.
    ``land=False`` skips step 1 when the sources already are an immutable
    snapshot (files written once), which is a consistent state by itself.
    Rerunning a day rewrites the same files and partitions, so it is
    idempotent. A table whose load is rejected (NULL audit times) keeps its
    earlier contents and reports 0 rows; with ``raise_rejections`` the run then
    fails, after every other table is loaded. Returns table_name and rows written
    per warehouse table.
    """
    root = work_root.rstrip("/")
    landed = land_sources(spark, tables, f"{root}/landing")[0] if land else tables
    if on_invalid == "drop":
        # Rows dropped for an invalid phone are kept beside the day's load.
        quarantine = invalid_phone_quarantine(landed, run_date)
        quarantine.write.mode("overwrite").parquet(
            f"{root}/quarantine/{PARTITION_COLUMN}={as_date(run_date).isoformat()}")
    staged_csv_export(landed, f"{root}/staging", run_date, on_invalid)
    loaded = dict(staged_folder_load(spark, f"{root}/staging/{as_date(run_date).isoformat()}",
                                     f"{root}/warehouse", raise_rejections=raise_rejections))
    rows = [(t, int(loaded.get(t, 0))) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def ordered_fact_export(complaint_fact: DataFrame, news_fact: DataFrame, export_root: str) -> DataFrame:
    """Write the complaint fact sorted by user_id and the news fact sorted by
    news_id as CSV (without updated_at), and return the complaint rows in
    file order with a 1-based line number.

    The sort is a range-partitioned global sort, so the output is a folder of
    part files whose name order is the row order; no single task holds the
    whole table. Line numbers come from per-partition row counts (one small
    row per partition) added as offsets, not from a global window.
    """
    root = export_root.rstrip("/")
    cf = complaint_fact.drop("updated_at").orderBy("user_id", "complaint_process_id")
    # Ties on user_id are ordered by step id, so the file order is fixed.
    nf = news_fact.drop("updated_at").orderBy("news_id")
    for df, name in ((cf, "complaint_facts"), (nf, "news_facts")):
        writer = df.write.mode("overwrite")
        for k, v in CSV_OPTIONS.items():
            writer = writer.option(k, v)
        writer.csv(f"{root}/{name}.csv")
    spark = complaint_fact.sparkSession
    exported = (spark.read.schema(staged_schema("complaint_facts")).option("header", "true")
                .option("multiLine", "true").option("escape", '"').csv(f"{root}/complaint_facts.csv")
                .select("user_id", "complaint_process_id",
                        F.regexp_extract(F.input_file_name(), r"part-([0-9]+)", 1).cast("int").alias("_part"),
                        F.monotonically_increasing_id().alias("_mid")))
    # Within one file, monotonically_increasing_id grows with the row position.
    positioned = exported.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy("_mid")))
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per part file, so this window is bounded by the file count.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (positioned.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_pos")).cast("bigint").alias("line"),
                    "user_id", "complaint_process_id"))


def load_source_days(tables: dict[str, DataFrame], warehouse_root: str, table: str,
                     first_day: dt.date | None = None, last_day: dt.date | None = None,
                     on_invalid: str = "drop", run: str | None = None) -> list[DayLoad]:
    """Load many days of one dimension in one job.

    Covers every day from ``first_day`` to ``last_day``, or without these every
    day on which a source row was last updated. With ``on_invalid='fail'``, a
    phone that is not a 64-bit integer rejects its day instead of dropping its
    row. Rejected days keep their earlier rows.
    """
    source = tables[SOURCE_OF[table]]
    if first_day is not None:
        source = source.where((F.col("updated_at") >= day_start(first_day)) & (F.col("updated_at") < day_end(last_day)))
        days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    else:
        found = source.select(F.to_date("updated_at").alias("day")).where("day is not null").distinct()
        days = [r["day"] for r in found.collect()]
    ranged = tables | {SOURCE_OF[table]: source}
    refused = invalid_phone_days(ranged, table) if on_invalid == "fail" else {}
    rows = build_dimension(table, ranged, None, on_invalid="drop")
    if refused:
        rows = rows.where(~F.col(PARTITION_COLUMN).isin(list(refused)))
    problems = {day: f"invalid phones: {n} rows" for day, n in refused.items()}
    return write_dimension_days(rows, warehouse_root, table, days, problems, run=run)


def day_range_backfill(spark: SparkSession, tables: dict[str, DataFrame], warehouse_root: str,
                       first_day: dt.date | str, last_day: dt.date | str, run: str) -> DataFrame:
    """Load the five dimensions for every day from ``first_day`` to
    ``last_day``, one Spark job per table for the whole range.

    Exactly the days of the range are replaced. A day whose slice has a NULL in
    a required column is rejected and keeps its earlier partition. Invalid
    phones drop their rows. ``run`` names the backfill in the load log: started
    again under that name after a stop, it skips the tables that were finished.
    Returns table_name, day and the rows now in the partition, for every table
    and day of the range.
    """
    lo, hi = as_date(first_day), as_date(last_day)
    finished = {r["table_name"] for r in load_log(spark, warehouse_root).where(F.col("run") == run)
                .select("table_name").distinct().collect()}
    in_parallel(lambda table: load_source_days(tables, warehouse_root, table, lo, hi, run=run),
                [t for t in DIMENSION_TABLES if t not in finished])
    held = partition_rows(spark, warehouse_root, DIMENSION_TABLES)
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    return spark.createDataFrame([(t, d, held.get((t, d), 0)) for t in DIMENSION_TABLES for d in days],
                                 "table_name string, day date, rows bigint")


def warehouse_reload(spark: SparkSession, tables: dict[str, DataFrame], warehouse_root: str,
                     raise_rejections: bool = False) -> DataFrame:
    """Load every day of the five dimensions again, with strict checks.

    A day with a phone that is not a 64-bit integer, or a row without audit
    times, is rejected: it keeps the rows it had and stops no other load.
    Running it again changes nothing. Returns table_name, day, outcome ('loaded'
    or 'rejected') and the rows now in the partition. With ``raise_rejections``
    the run ends with an error that names the rejected loads, once all others
    are done.
    """
    done = in_parallel(lambda table: load_source_days(tables, warehouse_root, table, on_invalid="fail"), DIMENSION_TABLES)
    held = partition_rows(spark, warehouse_root, DIMENSION_TABLES)
    loads = [(table, load) for table, days in zip(DIMENSION_TABLES, done) for load in days]
    rejected = [f"{table} {load.day}: {load.problem}" for table, load in loads if load.problem]
    if rejected and raise_rejections:
        raise LoadRejected("; ".join(rejected))
    return spark.createDataFrame(
        [(table, load.day, "rejected" if load.problem else "loaded", held.get((table, load.day), 0)) for table, load in loads],
        "table_name string, day date, outcome string, rows bigint")


def source_extract_sql() -> str:
    """table_name, rows, max_updated_at of the six sources."""
    parts = [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
             f"{'max(updated_at)' if t != 'categories' else 'CAST(NULL AS TIMESTAMP)'} AS max_updated_at "
             f"FROM {t}" for t in OPERATIONAL_TABLES]
    return " UNION ALL ".join(parts)


def day_range_backfill_sql(first_day: str, last_day: str) -> str:
    """table_name, day, rows of the five dimensions for every day of the range."""
    builders = {"dim_complaints": dr.dim_complaints_sql, "dim_users": dr.dim_users_sql,
                "dim_admins": dr.dim_admins_sql, "dim_complaint_processes": dr.dim_complaint_processes_sql,
                "dim_news": dr.dim_news_sql}
    parts = []
    d = as_date(first_day)
    while d <= as_date(last_day):
        for t, b in builders.items():
            parts.append(f"SELECT '{t}' AS table_name, DATE '{d}' AS day, CAST(count(*) AS BIGINT) AS rows "
                         f"FROM ({b(d.isoformat())}) x")
        d += dt.timedelta(days=1)
    return " UNION ALL ".join(parts)
