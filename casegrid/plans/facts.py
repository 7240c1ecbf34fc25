"""The two snapshot facts.

complaint_facts has one row per processing step whose complaint, user and
admin are all known. It carries table-wide counts (repeated on every row),
the complaint's handling days and its user's outcome counts. All measures
come from the base tables, before any join.

Plan shape: one aggregate of the step log per complaint id yields both the
newest status (for the table-wide counts) and the handling days. Complaints
join known users with their outcome counts on ``user_id``; the much larger
step stream then joins that one-row-per-complaint table on ``complaint_id``.
Both joins salt hot keys (a hotline user, a complaint with a huge history),
see ``operators.skew``. The table-wide counts
are one-row aggregates broadcast to every row, bounded by construction.

news_facts has one row per news item with a known admin, carrying the least
and most liked category and the latest news creation time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.functions.dates import day_start
from casegrid.functions.ids import ensure_prefix
from casegrid.functions.labels import REJECTED_STATUS, RESOLVED_STATUS, label_is
from casegrid.operators.skew import hot_keys_of, salted_join
from casegrid.operators.measures import (
    category_extremes, category_like_totals, complaint_global_counts, greatest_id_ignoring_case,
    last_created_news, process_time, status_counts_of, step_summary,
)
from casegrid.sources.schemas import WAREHOUSE_SCHEMAS, column_names

COMPLAINT_FACT_COLUMNS = column_names(WAREHOUSE_SCHEMAS["complaint_facts"])
NEWS_FACT_COLUMNS = column_names(WAREHOUSE_SCHEMAS["news_facts"])


def user_outcomes(complaints: DataFrame) -> DataFrame:
    """Per user: rejected and resolved complaints (by the complaint's own
    status) and the greatest raw complaint id, in one aggregate."""
    def n(label):
        return F.count_if(F.coalesce(label_is("status", label), F.lit(False)))
    return (complaints.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(n(REJECTED_STATUS).alias("user_rejected_complaints"),
                 n(RESOLVED_STATUS).alias("user_resolved_complaints"),
                 greatest_id_ignoring_case().alias("last_complaints")))


def complaint_facts(complaints: DataFrame, steps: DataFrame, users: DataFrame, admins: DataFrame,
                    run_date: dt.date | str) -> DataFrame:
    """The step-grain complaint fact, stamped with ``run_date`` 00:00."""
    summary = step_summary(steps)
    totals = complaint_global_counts(complaints).crossJoin(status_counts_of(summary))
    # Complaint and user attributes are folded into one row per complaint
    # first, so the (large) step stream joins only that table and the admins.
    complaint_info = (complaints.select(F.col("id").alias("complaint_id"), "user_id")
                      .join(summary.select("complaint_id", "verified_at", "closed_at"), "complaint_id", "left"))
    user_info = (users.select(F.col("id").alias("user_id")).distinct()
                 .join(user_outcomes(complaints), "user_id", "left"))
    # Hot admins and complaints of the step log, and hot users of the complaints, in one job.
    hot = hot_keys_of({"admin": (steps, "admin_id"), "complaint": (steps, "complaint_id"),
                       "user": (complaints, "user_id")})
    step_rows = salted_join(steps.select(F.col("id").alias("complaint_process_id"), "complaint_id", "admin_id"),
                            admins.select(F.col("id").alias("admin_id")).distinct(), "admin_id", "left_semi",
                            hot=hot["admin"])
    complaint_info = salted_join(complaint_info, user_info, "user_id", hot=hot["user"])
    rows = salted_join(step_rows, complaint_info, "complaint_id", hot=hot["complaint"])
    rows = rows.crossJoin(F.broadcast(totals))
    return rows.select(
        "user_id", ensure_prefix("complaint_id").alias("complaint_id"), "complaint_process_id", "admin_id",
        "total_complaints", "sum_verification", "sum_onprogress", "sum_resolved", "sum_rejected",
        "sum_deleted", "sum_public", "sum_private",
        process_time().alias("process_time"),
        F.coalesce("user_rejected_complaints", F.lit(0)).cast("bigint").alias("user_rejected_complaints"),
        F.coalesce("user_resolved_complaints", F.lit(0)).cast("bigint").alias("user_resolved_complaints"),
        "last_complaints",
        day_start(run_date).alias("updated_at"),
    )


def news_facts(news: DataFrame, categories: DataFrame, admins: DataFrame,
               run_date: dt.date | str) -> DataFrame:
    """The news fact, stamped with ``run_date`` 00:00. No rows when no news
    item has a known category (the extremes row is then empty)."""
    extremes = category_extremes(category_like_totals(news, categories))
    one_row = extremes.crossJoin(last_created_news(news))
    # A prolific admin is salted like the step log's intake admin.
    rows = (salted_join(news.select(F.col("id").alias("news_id"), "admin_id"),
                        admins.select(F.col("id").alias("admin_id")).distinct(), "admin_id", "left_semi")
            .crossJoin(F.broadcast(one_row)))
    return rows.select("admin_id", "news_id", "least_followed_category", "least_followed_category_likes",
                       "most_followed_category", "most_followed_category_likes", "last_created_news",
                       day_start(run_date).alias("updated_at"))
