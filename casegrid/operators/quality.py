"""Data-quality reports over the operational sources: referential orphans,
label spellings, phone outcomes, daily slice sizes and required columns."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.functions.dates import on_day, to_day
from casegrid.functions.labels import STATUS_LABELS, TYPE_LABELS, canonical_label
from casegrid.functions.phones import INVALID, phone_invalid_reason, phone_outcome, phone_value
from casegrid.operators.measures import latest_status


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# (relation name, child table, child column, parent table, parent column)
REFERENCES = [
    ("complaints.user_id", "complaints", "user_id", "users", "id"),
    ("complaint_processes.complaint_id", "complaint_processes", "complaint_id", "complaints", "id"),
    ("complaint_processes.admin_id", "complaint_processes", "admin_id", "admins", "id"),
    ("news.admin_id", "news", "admin_id", "admins", "id"),
    ("news.category_id", "news", "category_id", "categories", "id"),
]


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relation: child rows, rows with a NULL reference, and rows whose
    reference names no parent (exact match; soft-deleted parents count).

    Rows are counted per reference before the join, so a hotline user or a
    large share of NULLs is a single row there."""
    def total(rows):
        return F.coalesce(F.sum(rows), F.lit(0))

    found = []
    for relation, child, ccol, parent, pcol in REFERENCES:
        counts = tables[child].groupBy(F.col(ccol).alias("ref")).agg(F.count(F.lit(1)).alias("rows"))
        known = tables[parent].select(F.col(pcol).alias("ref"), F.lit(True).alias("known")).distinct()
        found.append(counts.join(known, "ref", "left").agg(
            total(F.col("rows")).alias("total"), total(F.when(F.col("ref").isNull(), F.col("rows"))).alias("nulls"),
            total(F.when(F.col("ref").isNotNull() & F.col("known").isNull(), F.col("rows"))).alias("orphans"))
            .select(F.lit(relation).alias("relation"), "total", "nulls", "orphans"))
    return _union(found)


ORPHAN_REFERENCES_SQL = """
SELECT 'complaints.user_id' AS relation, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)) AS BIGINT) AS orphans
FROM complaints
UNION ALL
SELECT 'complaint_processes.complaint_id', count(*), count(*) FILTER (WHERE complaint_id IS NULL),
       count(*) FILTER (WHERE complaint_id IS NOT NULL AND complaint_id NOT IN (SELECT id FROM complaints))
FROM complaint_processes
UNION ALL
SELECT 'complaint_processes.admin_id', count(*), count(*) FILTER (WHERE admin_id IS NULL),
       count(*) FILTER (WHERE admin_id IS NOT NULL AND admin_id NOT IN (SELECT id FROM admins))
FROM complaint_processes
UNION ALL
SELECT 'news.admin_id', count(*), count(*) FILTER (WHERE admin_id IS NULL),
       count(*) FILTER (WHERE admin_id IS NOT NULL AND admin_id NOT IN (SELECT id FROM admins))
FROM news
UNION ALL
SELECT 'news.category_id', count(*), count(*) FILTER (WHERE category_id IS NULL),
       count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories))
FROM news
"""


# (table, column, canonical labels) examined by the spelling report.
LABEL_COLUMNS = [
    ("complaints", "status", STATUS_LABELS),
    ("complaints", "type", TYPE_LABELS),
    ("complaint_processes", "status", STATUS_LABELS),
]


def label_spelling_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored spelling of status and type labels with its canonical
    label (matched ignoring case only) and how often it occurs."""
    parts = []
    for table, column, labels in LABEL_COLUMNS:
        counted = tables[table].groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                    "raw", canonical_label("raw", labels).alias("canonical"), "rows"))
    return _union(parts)


LABEL_SPELLING_REPORT_SQL = """
WITH raw AS (
  SELECT 'complaints' AS table_name, 'status' AS column_name, status AS raw FROM complaints
  UNION ALL SELECT 'complaints', 'type', type FROM complaints
  UNION ALL SELECT 'complaint_processes', 'status', status FROM complaint_processes)
SELECT table_name, column_name, raw,
  CASE WHEN column_name = 'status' THEN
         CASE lower(raw) WHEN 'pending' THEN 'Pending' WHEN 'verifikasi' THEN 'Verifikasi'
           WHEN 'on progress' THEN 'On Progress' WHEN 'selesai' THEN 'Selesai' WHEN 'ditolak' THEN 'Ditolak' END
       ELSE CASE lower(raw) WHEN 'public' THEN 'public' WHEN 'private' THEN 'private' END END AS canonical,
  CAST(count(*) AS BIGINT) AS rows
FROM raw GROUP BY table_name, column_name, raw
"""


def _people(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        tables[name].select(F.lit(name).alias("table_name"), "id",
                            F.col("telephone_number").alias("raw"), "updated_at")
        for name in ("users", "admins")
    ])


def phone_normalize(tables: dict[str, DataFrame]) -> DataFrame:
    """Every user and admin phone classified as kept, no_prefix or invalid,
    with the integer value of kept ones."""
    return _people(tables).select("table_name", "id", "raw",
                                  phone_outcome("raw").alias("outcome"),
                                  phone_value("raw").alias("phone"))


PHONE_NORMALIZE_SQL = """
WITH p AS (SELECT 'users' AS table_name, id, telephone_number AS raw FROM users
           UNION ALL SELECT 'admins', id, telephone_number FROM admins),
o AS (SELECT *, CASE WHEN raw IS NULL OR NOT (starts_with(raw, '0') OR starts_with(raw, '8')) THEN 'no_prefix'
                     WHEN NOT regexp_full_match(raw, '[0-9]+') OR TRY_CAST(raw AS BIGINT) IS NULL THEN 'invalid'
                     ELSE 'kept' END AS outcome FROM p)
SELECT table_name, id, raw, outcome, CASE WHEN outcome = 'kept' THEN CAST(raw AS BIGINT) END AS phone FROM o
"""


def invalid_phone_quarantine(tables: dict[str, DataFrame], day: dt.date | str) -> DataFrame:
    """The day's user and admin rows whose phone passes the prefix rule but is
    not a 64-bit integer, with the reason; under the drop setting these rows
    are left out of the day's dimension partitions."""
    cands = _people(tables).where(on_day("updated_at", day))
    return (cands.where(phone_outcome("raw") == INVALID)
            .select("table_name", "id", F.col("raw").alias("telephone_number"), "updated_at",
                    phone_invalid_reason("raw").alias("reason")))


def invalid_phone_quarantine_sql(day: str) -> str:
    return f"""
WITH p AS (SELECT 'users' AS table_name, id, telephone_number, updated_at FROM users
           UNION ALL SELECT 'admins', id, telephone_number, updated_at FROM admins)
SELECT table_name, id, telephone_number, updated_at,
       CASE WHEN NOT regexp_full_match(telephone_number, '[0-9]+') THEN 'not_digits' ELSE 'too_large' END AS reason
FROM p
WHERE updated_at >= TIMESTAMP '{day} 00:00:00' AND updated_at < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
  AND (starts_with(telephone_number, '0') OR starts_with(telephone_number, '8'))
  AND NOT (regexp_full_match(telephone_number, '[0-9]+') AND TRY_CAST(telephone_number AS BIGINT) IS NOT NULL)
"""


SLICED_TABLES = ["complaints", "complaint_processes", "users", "admins", "news"]


def updated_on_day_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per source table and calendar day of ``updated_at``: the size of
    every daily slice the loads would extract."""
    return _union([
        tables[name].where(F.col("updated_at").isNotNull())
        .groupBy(to_day("updated_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "day", "rows")
        for name in SLICED_TABLES
    ])


UPDATED_ON_DAY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(updated_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {t} WHERE updated_at IS NOT NULL GROUP BY 2"
    for t in SLICED_TABLES
)


def status_mismatch(complaints: DataFrame, steps: DataFrame) -> DataFrame:
    """Complaints whose own status disagrees (ignoring case) with the status
    of their newest step, the two sources the facts use for per-user and
    table-wide counts. Complaints without steps are not listed."""
    newest = latest_status(steps.where(F.col("complaint_id").isNotNull())).select(
        F.col("complaint_id").alias("id"), F.col("status").alias("step_status"),
        F.col("created_at").alias("step_created_at"))
    joined = complaints.select("id", "user_id", "status").join(newest, "id")
    return joined.where(~F.lower("status").eqNullSafe(F.lower("step_status")))


STATUS_MISMATCH_SQL = """
WITH newest AS (
  SELECT complaint_id, status, created_at FROM (
    SELECT complaint_id, status, created_at,
           row_number() OVER (PARTITION BY complaint_id ORDER BY created_at DESC NULLS LAST, id DESC) rn
    FROM complaint_processes WHERE complaint_id IS NOT NULL) t WHERE rn = 1)
SELECT c.id, c.user_id, c.status, n.status AS step_status, n.created_at AS step_created_at
FROM complaints c JOIN newest n ON n.complaint_id = c.id
WHERE lower(c.status) IS DISTINCT FROM lower(n.status)
"""
