"""Row shaping of the five dimensions.

Each builder selects the rows last updated on a day (or, with ``day=None``,
on every day at once, each row landing in the partition of its own
``updated_at`` day), normalises ids, turns empty strings into NULL and adds
``updated_date``. Writing and validation live in ``casegrid.plans.dimensions``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrid.functions.dates import date_lit, on_day, to_day
from casegrid.functions.ids import ensure_prefix
from casegrid.functions.phones import phone_has_prefix, phone_is_integer
from casegrid.functions.text import empty_to_null


def _slice(df: DataFrame, day: dt.date | str | None, ts: str = "updated_at") -> tuple[DataFrame, Column]:
    if day is None:
        return df.where(F.col(ts).isNotNull()), to_day(ts).alias("updated_date")
    return df.where(on_day(ts, day)), date_lit(day).alias("updated_date")


def _text(c: str) -> Column:
    return empty_to_null(c).alias(c)


AUDIT = ["created_at", "updated_at", "deleted_at"]


def dim_complaints_rows(complaints: DataFrame, day: dt.date | str | None) -> DataFrame:
    rows, updated_date = _slice(complaints, day)
    return rows.select(ensure_prefix("id").alias("id"), _text("description"), _text("address"),
                       _text("type"), "total_likes", *AUDIT, updated_date)


def dim_complaint_processes_rows(steps: DataFrame, day: dt.date | str | None) -> DataFrame:
    rows, updated_date = _slice(steps, day)
    return rows.select("id", empty_to_null(ensure_prefix("complaint_id")).alias("complaint_id"),
                       _text("status"), _text("message"), *AUDIT, updated_date)


def dim_news_rows(news: DataFrame, categories: DataFrame, day: dt.date | str | None) -> DataFrame:
    rows, updated_date = _slice(news, day)
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (rows.join(cats, "category_id")
            .select("id", "category", _text("title"), "total_likes", *AUDIT, updated_date))


def people_candidates(people: DataFrame, day: dt.date | str | None, extra: list[str]) -> DataFrame:
    """Users or admins updated on the day, before the phone filter."""
    rows, updated_date = _slice(people, day)
    return rows.select("id", _text("name"), _text("email"), "telephone_number", *extra,
                       *AUDIT, updated_date)


def keep_phones(cands: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """Apply the phone rule: keep rows whose phone starts with 0 or 8 and
    store it as an integer. A kept phone that is not a 64-bit integer fails
    the job (``on_invalid='fail'``, ANSI cast) or drops its row ('drop')."""
    phone = F.col("telephone_number")
    kept = cands.where(phone_has_prefix(phone))
    if on_invalid == "drop":
        kept = kept.where(phone_is_integer(phone))
        value = phone.cast("bigint")
    elif on_invalid == "fail":
        value = F.when(phone_is_integer(phone), phone.cast("bigint")).otherwise(
            F.raise_error(F.concat(F.lit("telephone_number is not a 64-bit integer: "), phone))
        ).cast("bigint")
    else:
        raise ValueError("on_invalid must be 'fail' or 'drop'")
    cols = [value.alias("telephone_number") if c == "telephone_number" else F.col(c) for c in cands.columns]
    return kept.select(*cols)


def dim_users_rows(users: DataFrame, day: dt.date | str | None, on_invalid: str = "fail") -> DataFrame:
    return keep_phones(people_candidates(users, day, []), on_invalid)


def dim_admins_rows(admins: DataFrame, day: dt.date | str | None, on_invalid: str = "fail") -> DataFrame:
    cands = people_candidates(admins, day, ["is_super_admin"])
    cands = cands.select("id", "name", "email", "telephone_number", "is_super_admin", *AUDIT, "updated_date")
    return keep_phones(cands, on_invalid)


def _sql_slice(day: str) -> str:
    return (f"updated_at >= TIMESTAMP '{day} 00:00:00' "
            f"AND updated_at < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY")


def dim_complaints_sql(day: str) -> str:
    return f"""
SELECT CASE WHEN starts_with(id, 'C-') THEN id ELSE 'C-' || id END AS id,
       NULLIF(description, '') AS description, NULLIF(address, '') AS address, NULLIF(type, '') AS type,
       total_likes, created_at, updated_at, deleted_at, DATE '{day}' AS updated_date
FROM complaints WHERE {_sql_slice(day)}
"""


def dim_complaint_processes_sql(day: str) -> str:
    return f"""
SELECT id, NULLIF(CASE WHEN starts_with(complaint_id, 'C-') THEN complaint_id ELSE 'C-' || complaint_id END, '')
         AS complaint_id,
       NULLIF(status, '') AS status, NULLIF(message, '') AS message,
       created_at, updated_at, deleted_at, DATE '{day}' AS updated_date
FROM complaint_processes WHERE {_sql_slice(day)}
"""


def dim_news_sql(day: str) -> str:
    return f"""
SELECT n.id, c.name AS category, NULLIF(n.title, '') AS title, n.total_likes,
       n.created_at, n.updated_at, n.deleted_at, DATE '{day}' AS updated_date
FROM news n JOIN categories c ON c.id = n.category_id
WHERE n.updated_at >= TIMESTAMP '{day} 00:00:00' AND n.updated_at < TIMESTAMP '{day} 00:00:00' + INTERVAL 1 DAY
"""


def _phone_ok_sql() -> str:
    return ("(starts_with(telephone_number, '0') OR starts_with(telephone_number, '8')) "
            "AND regexp_full_match(telephone_number, '[0-9]+') "
            "AND TRY_CAST(telephone_number AS BIGINT) IS NOT NULL")


def dim_users_sql(day: str) -> str:
    return f"""
SELECT id, NULLIF(name, '') AS name, NULLIF(email, '') AS email, CAST(telephone_number AS BIGINT) AS telephone_number,
       created_at, updated_at, deleted_at, DATE '{day}' AS updated_date
FROM users WHERE {_sql_slice(day)} AND {_phone_ok_sql()}
"""


def dim_admins_sql(day: str) -> str:
    return f"""
SELECT id, NULLIF(name, '') AS name, NULLIF(email, '') AS email, CAST(telephone_number AS BIGINT) AS telephone_number,
       is_super_admin, created_at, updated_at, deleted_at, DATE '{day}' AS updated_date
FROM admins WHERE {_sql_slice(day)} AND {_phone_ok_sql()}
"""


def dim_complaints_range_sql(first_day: str, last_day: str | None = None) -> str:
    """id, description, updated_date of the complaint dimension built for
    every day, over first_day <= updated_date <= last_day."""
    upper = f" AND CAST(updated_at AS DATE) <= DATE '{last_day}'" if last_day else ""
    return f"""
SELECT CASE WHEN starts_with(id, 'C-') THEN id ELSE 'C-' || id END AS id,
       NULLIF(description, '') AS description, CAST(updated_at AS DATE) AS updated_date
FROM complaints WHERE updated_at IS NOT NULL AND CAST(updated_at AS DATE) >= DATE '{first_day}'{upper}
"""
