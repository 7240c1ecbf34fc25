"""Day loads of the five dimensions.

A load builds the day's slice, validates it in one aggregate pass (NULL
``created_at``/``updated_at``, rows from another day, and - when invalid
phones must fail the run - phones that are not 64-bit integers) and only then
replaces the day's partition. A rejected load raises and leaves the table as
it was.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.functions.phones import phone_has_prefix, phone_is_integer
from casegrid.operators.dimension_rows import (
    dim_admins_rows, dim_complaint_processes_rows, dim_complaints_rows, dim_news_rows,
    dim_users_rows, people_candidates,
)
from casegrid.sources.schemas import DIMENSION_TABLES
from casegrid.sources.warehouse import write_dimension_day

SOURCE_OF = {
    "dim_complaints": "complaints",
    "dim_users": "users",
    "dim_admins": "admins",
    "dim_complaint_processes": "complaint_processes",
    "dim_news": "news",
}


class InvalidPhone(ValueError):
    """A kept phone is not a 64-bit integer and the run was set to fail."""


def build_dimension(table: str, tables: dict[str, DataFrame], day: dt.date | str | None,
                    on_invalid: str = "fail") -> DataFrame:
    """Rows of ``table`` for ``day`` (every day at once when ``day`` is None)."""
    if table == "dim_complaints":
        return dim_complaints_rows(tables["complaints"], day)
    if table == "dim_complaint_processes":
        return dim_complaint_processes_rows(tables["complaint_processes"], day)
    if table == "dim_news":
        return dim_news_rows(tables["news"], tables["categories"], day)
    if table == "dim_users":
        return dim_users_rows(tables["users"], day, on_invalid)
    if table == "dim_admins":
        return dim_admins_rows(tables["admins"], day, on_invalid)
    raise KeyError(table)


def invalid_phone_count(tables: dict[str, DataFrame], table: str, day: dt.date | str) -> int:
    source = tables[SOURCE_OF[table]]
    extra = ["is_super_admin"] if table == "dim_admins" else []
    cands = people_candidates(source, day, extra)
    phone = F.col("telephone_number")
    return cands.where(phone_has_prefix(phone) & ~phone_is_integer(phone)).count()


def invalid_phone_days(tables: dict[str, DataFrame], table: str) -> dict[dt.date, int]:
    """Rows whose phone passes the prefix rule but is no 64-bit integer, by day of last update."""
    if table not in ("dim_users", "dim_admins"):
        return {}
    phone = F.col("telephone_number")
    bad = people_candidates(tables[SOURCE_OF[table]], None, []).where(phone_has_prefix(phone) & ~phone_is_integer(phone))
    return {r["updated_date"]: r["count"] for r in bad.groupBy("updated_date").count().collect()}


def load_dimension_day(table: str, tables: dict[str, DataFrame], warehouse_root: str,
                       day: dt.date | str, on_invalid: str = "fail") -> int:
    """Build, validate and write one day's partition; returns rows written."""
    if table in ("dim_users", "dim_admins") and on_invalid == "fail":
        bad = invalid_phone_count(tables, table, day)
        if bad:
            raise InvalidPhone(f"{table}: {bad} phone(s) on {day} are not 64-bit integers; nothing written")
    rows = build_dimension(table, tables, day, on_invalid)
    return write_dimension_day(rows, warehouse_root, table, day)


def required_columns_check(tables: dict[str, DataFrame], day: dt.date | str) -> DataFrame:
    """NULL counts of the required audit columns in every dimension slice of
    ``day`` (users and admins before the phone filter), and whether the
    table's load would be rejected."""
    parts = []
    for table in DIMENSION_TABLES:
        if table in ("dim_users", "dim_admins"):
            extra = ["is_super_admin"] if table == "dim_admins" else []
            rows = people_candidates(tables[SOURCE_OF[table]], day, extra)
        else:
            rows = build_dimension(table, tables, day)
        counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ("created_at", "updated_at")])
        parts.append(counts.select(
            F.lit(table).alias("table_name"),
            F.explode(F.array(
                F.struct(F.lit("created_at").alias("column_name"), F.col("created_at").alias("null_rows")),
                F.struct(F.lit("updated_at").alias("column_name"), F.col("updated_at").alias("null_rows")),
            )).alias("c"),
            ((F.col("created_at") + F.col("updated_at")) > 0).alias("rejected"),
        ).select("table_name", "c.column_name", "c.null_rows", "rejected"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def required_columns_check_sql(day: str) -> str:
    slice_ = (f"updated_at >= TIMESTAMP '{day} 00:00:00' "
              f"AND updated_at < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY")
    parts = []
    for table, source in SOURCE_OF.items():
        if table == "dim_news":
            src = f"(SELECT n.* FROM news n JOIN categories c ON c.id = n.category_id) s"
        else:
            src = f"{source} s"
        parts.append(f"""
SELECT '{table}' AS table_name, c.column_name,
       CASE c.column_name WHEN 'created_at' THEN n_created ELSE n_updated END AS null_rows,
       (n_created + n_updated) > 0 AS rejected
FROM (SELECT CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS n_created,
             CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS n_updated
      FROM {src} WHERE {slice_}) x,
     (VALUES ('created_at'), ('updated_at')) c(column_name)""")
    return " UNION ALL ".join(parts)
