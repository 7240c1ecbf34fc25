"""Operational reports over complaints, steps and news: workloads, per-user
summaries, daily volumes and backlog, transitions, leaderboards and response
times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.dates import date_lit, to_day
from casegrid.functions.labels import (
    CLOSING_STATUSES, REJECTED_STATUS, RESOLVED_STATUS, VERIFIED_STATUS, label_in, label_is,
)
from casegrid.operators.measures import complaint_process_days, greatest_id_ignoring_case
from casegrid.operators.sequence import neighbour_in_group


def _is(c, label):
    return F.coalesce(label_is(c, label), F.lit(False))


def _in(c, labels):
    return F.coalesce(label_in(c, labels), F.lit(False))


def admin_workload(steps: DataFrame, admins: DataFrame) -> DataFrame:
    """Per admin (every admins row): steps, distinct complaints, verifications,
    closures, first and last step time. Steps of unknown or NULL admins are
    left out; soft-deleted steps and steps of unknown complaints count."""
    per_admin = (steps.where(F.col("admin_id").isNotNull())
                 .groupBy("admin_id")
                 .agg(F.count(F.lit(1)).alias("steps"),
                      F.count_distinct("complaint_id").alias("complaints"),
                      F.count_if(_is("status", VERIFIED_STATUS)).alias("verifications"),
                      F.count_if(_in("status", CLOSING_STATUSES)).alias("closures"),
                      F.min("created_at").alias("first_step_at"),
                      F.max("created_at").alias("last_step_at")))
    return (admins.select(F.col("id").alias("admin_id"))
            .join(per_admin, "admin_id", "left")
            .select("admin_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("steps", "complaints", "verifications", "closures")],
                    "first_step_at", "last_step_at"))


ADMIN_WORKLOAD_SQL = """
SELECT a.id AS admin_id,
       CAST(count(s.id) AS BIGINT) AS steps,
       CAST(count(DISTINCT s.complaint_id) AS BIGINT) AS complaints,
       CAST(count(*) FILTER (WHERE lower(s.status) = 'verifikasi') AS BIGINT) AS verifications,
       CAST(count(*) FILTER (WHERE lower(s.status) IN ('selesai', 'ditolak')) AS BIGINT) AS closures,
       min(s.created_at) AS first_step_at, max(s.created_at) AS last_step_at
FROM admins a LEFT JOIN complaint_processes s ON s.admin_id = a.id
GROUP BY a.id
"""


def user_complaint_summary(complaints: DataFrame, users: DataFrame) -> DataFrame:
    """Per users row: complaints by visibility and outcome, first and latest
    filing time, greatest complaint id. Users without complaints get zeros."""
    per_user = (complaints.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("complaints"),
                     F.count_if(_is("type", "public")).alias("public"),
                     F.count_if(_is("type", "private")).alias("private"),
                     F.count_if(_is("status", RESOLVED_STATUS)).alias("resolved"),
                     F.count_if(_is("status", REJECTED_STATUS)).alias("rejected"),
                     F.min("created_at").alias("first_created_at"),
                     F.max("created_at").alias("last_created_at"),
                     greatest_id_ignoring_case().alias("last_complaints")))
    counts = ("complaints", "public", "private", "resolved", "rejected")
    return (users.select(F.col("id").alias("user_id"))
            .join(per_user, "user_id", "left")
            .select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                    "first_created_at", "last_created_at", "last_complaints"))


USER_COMPLAINT_SUMMARY_SQL = """
WITH per_user AS (
  SELECT user_id, count(*) AS complaints,
         count(*) FILTER (WHERE lower(type) = 'public') AS public, count(*) FILTER (WHERE lower(type) = 'private') AS private,
         count(*) FILTER (WHERE lower(status) = 'selesai') AS resolved, count(*) FILTER (WHERE lower(status) = 'ditolak') AS rejected,
         min(created_at) AS first_created_at, max(created_at) AS last_created_at,
         arg_max(id, lower(id) || chr(1) || id) AS last_complaints
  FROM complaints WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.id AS user_id,
       CAST(COALESCE(p.complaints, 0) AS BIGINT) AS complaints,
       CAST(COALESCE(p.public, 0) AS BIGINT) AS public,
       CAST(COALESCE(p.private, 0) AS BIGINT) AS private,
       CAST(COALESCE(p.resolved, 0) AS BIGINT) AS resolved,
       CAST(COALESCE(p.rejected, 0) AS BIGINT) AS rejected,
       p.first_created_at, p.last_created_at, p.last_complaints
FROM users u LEFT JOIN per_user p ON p.user_id = u.id
"""


def daily_complaint_volume(complaints: DataFrame) -> DataFrame:
    """Complaints filed per calendar day, by visibility, and how many of them
    are soft-deleted. filed = public + private + other_type."""
    public, private = _is("type", "public"), _is("type", "private")
    return (complaints.where(F.col("created_at").isNotNull())
            .groupBy(to_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("filed"),
                 F.count_if(public).alias("public"),
                 F.count_if(private).alias("private"),
                 F.count_if(~public & ~private).alias("other_type"),
                 F.count_if(F.col("deleted_at").isNotNull()).alias("deleted")))


DAILY_COMPLAINT_VOLUME_SQL = """
SELECT CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS filed,
       CAST(count(*) FILTER (WHERE lower(type) = 'public') AS BIGINT) AS public,
       CAST(count(*) FILTER (WHERE lower(type) = 'private') AS BIGINT) AS private,
       CAST(count(*) FILTER (WHERE type IS NULL OR lower(type) NOT IN ('public', 'private')) AS BIGINT) AS other_type,
       CAST(count(*) FILTER (WHERE deleted_at IS NOT NULL) AS BIGINT) AS deleted
FROM complaints WHERE created_at IS NOT NULL GROUP BY 1
"""


def open_backlog_by_day(complaints: DataFrame, steps: DataFrame) -> DataFrame:
    """For every day from the first to the last filing date: complaints filed
    by the end of the day with no closing step by then, and complaints whose
    earliest closing step falls on the day.

    Each complaint contributes +1 on its filing day and -1 on the later of its
    filing day and its first closing day; the backlog is the running sum. The
    running sum is a window over one row per day, so its size is bounded by
    the calendar, not by the data.
    """
    first_close = (steps.where(F.col("complaint_id").isNotNull() & _in("status", CLOSING_STATUSES))
                   .groupBy("complaint_id").agg(F.min("created_at").alias("closed_at")))
    filed = (complaints.where(F.col("created_at").isNotNull())
             .select(F.col("id").alias("complaint_id"), to_day("created_at").alias("filed_day"))
             .join(first_close, "complaint_id", "left")
             .select("filed_day", to_day("closed_at").alias("close_day")))
    events = filed.select(
        F.explode(F.array(
            F.struct(F.col("filed_day").alias("day"), F.lit(1).alias("delta"), F.lit(0).alias("closed")),
            F.struct(F.when(F.col("close_day").isNotNull(), F.greatest("filed_day", "close_day"))
                     .alias("day"), F.lit(-1).alias("delta"),
                     F.lit(0).alias("closed")),
            F.struct(F.col("close_day").alias("day"), F.lit(0).alias("delta"), F.lit(1).alias("closed")),
        )).alias("e")).select("e.*").where(F.col("day").isNotNull())
    per_day = events.groupBy("day").agg(F.sum("delta").alias("delta"), F.sum("closed").alias("closed"))
    span = filed.agg(F.min("filed_day").alias("lo"), F.max("filed_day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Deltas dated before the calendar cannot occur (every -1 is on or after
    # its +1), so a left join from the calendar keeps the running sum exact.
    return (calendar.join(per_day, "day", "left")
            .select("day",
                    F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("open"),
                    F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed_today")))


OPEN_BACKLOG_BY_DAY_SQL = """
WITH first_close AS (
  SELECT complaint_id, min(created_at) AS closed_at FROM complaint_processes
  WHERE complaint_id IS NOT NULL AND lower(status) IN ('selesai', 'ditolak') GROUP BY complaint_id),
c AS (
  SELECT c.id, c.created_at, f.closed_at FROM complaints c LEFT JOIN first_close f ON f.complaint_id = c.id
  WHERE c.created_at IS NOT NULL),
days AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT unnest(generate_series(CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE),
                                  INTERVAL 1 DAY)) AS d FROM c))
SELECT day,
  (SELECT CAST(count(*) AS BIGINT) FROM c
    WHERE c.created_at < day + INTERVAL 1 DAY
      AND NOT (c.closed_at IS NOT NULL AND c.closed_at < day + INTERVAL 1 DAY)) AS open,
  (SELECT CAST(count(*) AS BIGINT) FROM c WHERE CAST(c.closed_at AS DATE) = day) AS closed_today
FROM days
"""


def status_transition_counts(steps: DataFrame) -> DataFrame:
    """How often each (lower-case) status follows another within a complaint's
    steps ordered by created_at (NULLs first), then step id. The first step
    is a transition from NULL. NULL complaint ids are left out. A complaint
    with a very long history is split across tasks (see ``sequence``)."""
    seq = neighbour_in_group(
        steps.where(F.col("complaint_id").isNotNull())
             .select("complaint_id", "created_at", "id", F.lower("status").alias("status")),
        key="complaint_id", order=["created_at", "id"], carry=["status"], direction="previous")
    return (seq.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


STATUS_TRANSITION_COUNTS_SQL = """
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM (
  SELECT lower(lag(status) OVER (PARTITION BY complaint_id ORDER BY created_at ASC NULLS FIRST, id)) AS from_status,
         lower(status) AS to_status
  FROM complaint_processes WHERE complaint_id IS NOT NULL) t
GROUP BY 1, 2
"""


def top_liked_complaints(complaints: DataFrame, k: int = 100) -> DataFrame:
    """The k most liked public, not deleted complaints: likes descending, then
    id ascending. The limit is the feature (a leaderboard); the rank window
    runs over the k rows that remain."""
    top = (complaints.where(_is("type", "public") & F.col("deleted_at").isNull()
                            & F.col("total_likes").isNotNull())
           .select("id", "user_id", "total_likes")
           .orderBy(F.col("total_likes").desc(), F.col("id").asc())
           .limit(k))
    w = Window.orderBy(F.col("total_likes").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "id", "user_id", "total_likes")


def top_liked_complaints_sql(k: int = 100) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY total_likes DESC, id ASC) AS INTEGER) AS rank, id, user_id, total_likes
FROM complaints
WHERE lower(type) = 'public' AND deleted_at IS NULL AND total_likes IS NOT NULL
ORDER BY total_likes DESC, id ASC LIMIT {k}
"""


def complaints_without_steps(complaints: DataFrame, steps: DataFrame,
                             as_of: dt.date | str = "2024-07-01") -> DataFrame:
    """Complaints with no step at all (ids matched exactly), with the days
    waited until ``as_of``."""
    # One row per touched id (combined map-side), so a complaint with many
    # steps does not weigh on the anti-join.
    touched = steps.where(F.col("complaint_id").isNotNull()).select(F.col("complaint_id").alias("id")).distinct()
    return (complaints.join(touched, "id", "left_anti")
            .select("id", "user_id", "status", "created_at",
                    F.datediff(date_lit(as_of), to_day("created_at")).alias("days_waiting")))


COMPLAINTS_WITHOUT_STEPS_SQL = """
SELECT id, user_id, status, created_at,
       CAST(date_diff('day', CAST(created_at AS DATE), DATE '2024-07-01') AS INTEGER) AS days_waiting
FROM complaints c
WHERE NOT EXISTS (SELECT 1 FROM complaint_processes s WHERE s.complaint_id = c.id)
"""


def first_response_hours(complaints: DataFrame, steps: DataFrame) -> DataFrame:
    """Per complaint with at least one dated step: the first step time, an
    admin of that step, and hours from filing to it (microsecond exact)."""
    first = (steps.where(F.col("complaint_id").isNotNull() & F.col("created_at").isNotNull())
             .groupBy("complaint_id")
             .agg(F.min(F.struct("created_at", F.col("admin_id").isNull().alias("no_admin"),
                                 "admin_id")).alias("f")))
    return (complaints.select(F.col("id").alias("complaint_id"), F.col("created_at").alias("filed_at"))
            .join(first, "complaint_id")
            .select("complaint_id",
                    F.col("f.created_at").alias("first_step_at"),
                    F.col("f.admin_id").alias("first_admin_id"),
                    (F.timestamp_diff("MICROSECOND", F.col("filed_at"), F.col("f.created_at"))
                     / F.lit(3_600_000_000.0)).alias("response_hours")))


FIRST_RESPONSE_HOURS_SQL = """
WITH f AS (SELECT complaint_id, min(created_at) AS first_step_at FROM complaint_processes
           WHERE complaint_id IS NOT NULL AND created_at IS NOT NULL GROUP BY complaint_id)
SELECT c.id AS complaint_id, f.first_step_at,
       (SELECT min(s.admin_id) FROM complaint_processes s
         WHERE s.complaint_id = c.id AND s.created_at = f.first_step_at) AS first_admin_id,
       CAST(epoch_us(f.first_step_at) - epoch_us(c.created_at) AS DOUBLE) / 3600000000.0 AS response_hours
FROM complaints c JOIN f ON f.complaint_id = c.id
"""


def admin_news_activity(news: DataFrame, categories: DataFrame, admins: DataFrame) -> DataFrame:
    """Per non-null news.admin_id (known or not): news posted, likes, distinct
    category names among news with a known category, latest creation time."""
    with_cat = news.select("admin_id", "category_id", "total_likes", "created_at").join(
        categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")),
        "category_id", "left")
    per_admin = (with_cat.where(F.col("admin_id").isNotNull())
                 .groupBy("admin_id")
                 .agg(F.count(F.lit(1)).alias("news"),
                      F.coalesce(F.sum("total_likes"), F.lit(0)).cast("bigint").alias("likes"),
                      F.count_distinct("category").alias("categories"),
                      F.max("created_at").alias("last_created_news")))
    known = admins.select(F.col("id").alias("admin_id")).distinct().withColumn("known", F.lit(True))
    return (per_admin.join(known, "admin_id", "left")
            .select("admin_id", F.coalesce("known", F.lit(False)).alias("known"),
                    "news", "likes", "categories", "last_created_news"))


ADMIN_NEWS_ACTIVITY_SQL = """
SELECT n.admin_id,
       bool_or(a.id IS NOT NULL) AS known,
       CAST(count(*) AS BIGINT) AS news,
       CAST(COALESCE(sum(n.total_likes), 0) AS BIGINT) AS likes,
       CAST(count(DISTINCT c.name) AS BIGINT) AS categories,
       max(n.created_at) AS last_created_news
FROM news n
LEFT JOIN categories c ON c.id = n.category_id
LEFT JOIN (SELECT DISTINCT id FROM admins) a ON a.id = n.admin_id
WHERE n.admin_id IS NOT NULL
GROUP BY n.admin_id
"""


def soft_deleted_complaints(complaints: DataFrame) -> DataFrame:
    """Soft-deleted complaints with owner, times and days from filing to
    deletion (kept even when deletion predates filing)."""
    return (complaints.where(F.col("deleted_at").isNotNull())
            .select("id", "user_id", "status", "created_at", "deleted_at",
                    F.datediff(to_day("deleted_at"), to_day("created_at")).alias("days_to_delete")))


SOFT_DELETED_COMPLAINTS_SQL = """
SELECT id, user_id, status, created_at, deleted_at,
       CAST(date_diff('day', CAST(created_at AS DATE), CAST(deleted_at AS DATE)) AS INTEGER) AS days_to_delete
FROM complaints WHERE deleted_at IS NOT NULL
"""


def admin_handling_days(complaints: DataFrame, steps: DataFrame) -> DataFrame:
    """Per admin who logged a closing step: the distinct complaints they
    closed that have both a verification and a closing step, and the median
    and mean calendar days from latest verification to latest closing of
    those complaints. The median is exact; its buffer holds one count per
    distinct day value, which stays small."""
    days = complaint_process_days(complaints, steps).where(
        F.col("verified_at").isNotNull() & F.col("closed_at").isNotNull())
    closers = (steps.where(F.col("admin_id").isNotNull() & F.col("complaint_id").isNotNull()
                           & _in("status", CLOSING_STATUSES))
               .select("admin_id", "complaint_id").distinct())
    return (closers.join(days, "complaint_id")
            .groupBy("admin_id")
            .agg(F.count(F.lit(1)).alias("closed_complaints"),
                 F.percentile("process_time", F.lit(0.5)).alias("median_days"),
                 F.avg("process_time").alias("mean_days")))


ADMIN_HANDLING_DAYS_SQL = """
WITH t AS (
  SELECT complaint_id,
         max(CASE WHEN lower(status) = 'verifikasi' THEN created_at END) AS verified_at,
         max(CASE WHEN lower(status) IN ('selesai', 'ditolak') THEN created_at END) AS closed_at
  FROM complaint_processes WHERE complaint_id IS NOT NULL GROUP BY complaint_id),
d AS (
  SELECT c.id AS complaint_id,
         CAST(date_diff('day', CAST(t.verified_at AS DATE), CAST(t.closed_at AS DATE)) AS DOUBLE) AS process_time
  FROM complaints c JOIN t ON t.complaint_id = c.id
  WHERE t.verified_at IS NOT NULL AND t.closed_at IS NOT NULL),
closers AS (
  SELECT DISTINCT admin_id, complaint_id FROM complaint_processes
  WHERE admin_id IS NOT NULL AND complaint_id IS NOT NULL AND lower(status) IN ('selesai', 'ditolak'))
SELECT admin_id, CAST(count(*) AS BIGINT) AS closed_complaints,
       quantile_cont(process_time, 0.5) AS median_days, avg(process_time) AS mean_days
FROM closers JOIN d USING (complaint_id) GROUP BY admin_id
"""


def monthly_settlement(complaints: DataFrame, steps: DataFrame) -> DataFrame:
    """Per month of filing: complaints filed, closed within 7 and within 30
    days of filing (by their first closing step), and still without a
    closing step at the end of the month. Complaints without a filing time
    are left out."""
    first_close = (steps.where(F.col("complaint_id").isNotNull() & _in("status", CLOSING_STATUSES))
                   .groupBy("complaint_id").agg(F.min("created_at").alias("closed_at")))
    filed = (complaints.where(F.col("created_at").isNotNull())
             .select(F.col("id").alias("complaint_id"), "created_at")
             .join(first_close, "complaint_id", "left"))
    month = F.trunc(to_day("created_at"), "month")
    month_end = F.add_months(month, 1).cast("timestamp_ntz")

    def closed_within(days: int):
        return F.count_if(F.coalesce(F.col("closed_at") <= F.col("created_at") + F.make_dt_interval(F.lit(days)),
                                     F.lit(False)))

    return (filed.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("filed"),
                 closed_within(7).alias("closed_within_7_days"),
                 closed_within(30).alias("closed_within_30_days"),
                 F.count_if(F.col("closed_at").isNull() | (F.col("closed_at") >= month_end))
                 .alias("open_at_month_end")))


MONTHLY_SETTLEMENT_SQL = """
WITH fc AS (SELECT complaint_id, min(created_at) AS closed_at FROM complaint_processes
            WHERE complaint_id IS NOT NULL AND lower(status) IN ('selesai', 'ditolak') GROUP BY complaint_id),
f AS (SELECT c.created_at, fc.closed_at, CAST(date_trunc('month', c.created_at) AS DATE) AS month
      FROM complaints c LEFT JOIN fc ON fc.complaint_id = c.id WHERE c.created_at IS NOT NULL)
SELECT month, CAST(count(*) AS BIGINT) AS filed,
       CAST(count(*) FILTER (WHERE closed_at <= created_at + INTERVAL 7 DAY) AS BIGINT) AS closed_within_7_days,
       CAST(count(*) FILTER (WHERE closed_at <= created_at + INTERVAL 30 DAY) AS BIGINT) AS closed_within_30_days,
       CAST(count(*) FILTER (WHERE closed_at IS NULL OR closed_at >= month + INTERVAL 1 MONTH) AS BIGINT)
         AS open_at_month_end
FROM f GROUP BY month
"""
