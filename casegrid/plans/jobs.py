"""Job functions: each runs one report or pipeline over a folder of source
tables (``<source_dir>/<table>.parquet``) and returns its result as a
DataFrame. Jobs that write (facts, dimensions, staging, merges) write under a
fresh folder inside the session's shared checkpoint folder and return what
they wrote, read back.

These are the entry points a scheduler calls; parameters take the defaults
below unless a caller uses the library functions directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.functions.ids import ensure_prefix
from casegrid.operators import accounts, activity, approx, feed, measures, precedents, quality, replies
from casegrid.operators.dimension_rows import dim_complaints_rows
from casegrid.plans import daily, dimensions, history
from casegrid.plans.facts import complaint_facts, news_facts
from casegrid.sources.schemas import DIMENSION_TABLES, OPERATIONAL_TABLES, PARTITION_COLUMN
from casegrid.sources.staged import read_staged_csv, staged_path, write_staged_csv
from casegrid.sources.tables import read_table, read_tables
from casegrid.sources.warehouse import (
    read_dimension, read_fact, read_whole_table, replace_table, write_dimension_days, write_fact,
)
from casegrid.sources.workspace import new_run_dir

# Day the daily jobs run for when none is given: the snapshot day of the
# sample warehouse.
DEFAULT_RUN_DATE = dt.date(2024, 6, 20)
# As-of day for waiting times of untouched complaints.
DEFAULT_AS_OF = dt.date(2024, 7, 1)
# Backfill range: the week that ends on the run date.
DEFAULT_BACKFILL = (dt.date(2024, 6, 14), dt.date(2024, 6, 20))


def _t(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, names)


# ---- measures --------------------------------------------------------------

def complaint_global_counts_job(spark, source_dir):
    return measures.complaint_global_counts(read_table(spark, source_dir, "complaints"))


def latest_status_job(spark, source_dir):
    return measures.latest_status(read_table(spark, source_dir, "complaint_processes"))


def latest_status_counts_job(spark, source_dir):
    return measures.latest_status_counts(read_table(spark, source_dir, "complaint_processes"))


def user_status_counts_job(spark, source_dir):
    return measures.user_status_counts(read_table(spark, source_dir, "complaints"))


def user_max_complaint_id_job(spark, source_dir):
    return measures.user_max_complaint_id(read_table(spark, source_dir, "complaints"))


def category_like_totals_job(spark, source_dir):
    t = _t(spark, source_dir, "news", "categories")
    return measures.category_like_totals(t["news"], t["categories"])


def category_extremes_job(spark, source_dir):
    t = _t(spark, source_dir, "news", "categories")
    return measures.category_extremes(measures.category_like_totals(t["news"], t["categories"]))


def last_created_news_job(spark, source_dir):
    return measures.last_created_news(read_table(spark, source_dir, "news"))


def complaint_process_days_job(spark, source_dir):
    t = _t(spark, source_dir, "complaints", "complaint_processes")
    return measures.complaint_process_days(t["complaints"], t["complaint_processes"])


# ---- activity reports ----------------------------------------------------

def admin_workload_job(spark, source_dir):
    t = _t(spark, source_dir, "complaint_processes", "admins")
    return activity.admin_workload(t["complaint_processes"], t["admins"])


def user_complaint_summary_job(spark, source_dir):
    t = _t(spark, source_dir, "complaints", "users")
    return activity.user_complaint_summary(t["complaints"], t["users"])


def daily_complaint_volume_job(spark, source_dir):
    return activity.daily_complaint_volume(read_table(spark, source_dir, "complaints"))


def open_backlog_by_day_job(spark, source_dir):
    t = _t(spark, source_dir, "complaints", "complaint_processes")
    return activity.open_backlog_by_day(t["complaints"], t["complaint_processes"])


def status_transition_counts_job(spark, source_dir):
    return activity.status_transition_counts(read_table(spark, source_dir, "complaint_processes"))


def top_liked_complaints_job(spark, source_dir):
    return activity.top_liked_complaints(read_table(spark, source_dir, "complaints"))


def complaints_without_steps_job(spark, source_dir):
    t = _t(spark, source_dir, "complaints", "complaint_processes")
    return activity.complaints_without_steps(t["complaints"], t["complaint_processes"], DEFAULT_AS_OF)


def first_response_hours_job(spark, source_dir):
    t = _t(spark, source_dir, "complaints", "complaint_processes")
    return activity.first_response_hours(t["complaints"], t["complaint_processes"])


def admin_news_activity_job(spark, source_dir):
    t = _t(spark, source_dir, "news", "categories", "admins")
    return activity.admin_news_activity(t["news"], t["categories"], t["admins"])


def soft_deleted_complaints_job(spark, source_dir):
    return activity.soft_deleted_complaints(read_table(spark, source_dir, "complaints"))


# ---- approximate summaries -------------------------------------------------

def approx_daily_complainants_job(spark, source_dir):
    return approx.approx_daily_complainants(read_table(spark, source_dir, "complaints"))


def approx_distinct_requested_job(spark, source_dir):
    return approx.approx_distinct_requested(read_table(spark, source_dir, "reply_requests"))


def approx_process_days_quantiles_job(spark, source_dir):
    t = _t(spark, source_dir, "complaints", "complaint_processes")
    return approx.approx_process_days_quantiles(t["complaints"], t["complaint_processes"])


def approx_heavy_users_job(spark, source_dir):
    return approx.approx_heavy_users(read_table(spark, source_dir, "complaints"))


def complaint_review_sample_job(spark, source_dir):
    return approx.complaint_review_sample(read_table(spark, source_dir, "complaints"))


# ---- change feed -------------------------------------------------------------

def feed_dedup_job(spark, source_dir):
    return feed.feed_dedup(read_table(spark, source_dir, "complaint_feed"))


def complaint_current_state_job(spark, source_dir):
    return feed.complaint_current_state(read_table(spark, source_dir, "complaint_feed"))


def complaint_history_job(spark, source_dir):
    return feed.complaint_history(read_table(spark, source_dir, "complaint_feed"))


def complaint_daily_versions_job(spark, source_dir):
    """Rebuild the day-partitioned complaint dimension from the feed: every
    commit day becomes its own partition."""
    versions = feed.complaint_daily_versions(read_table(spark, source_dir, "complaint_feed"))
    root = new_run_dir(spark, "complaint_daily_versions")
    write_dimension_days(versions, root, "dim_complaints", check=False)
    return read_dimension(spark, root, "dim_complaints", dt.date.min, None, [
        "id", PARTITION_COLUMN, "description", "address", "type", "total_likes",
        "created_at", "updated_at", "deleted_at"])


def late_change_days_job(spark, source_dir):
    return feed.late_change_days(read_table(spark, source_dir, "complaint_feed"))


def complaint_snapshot_merge_job(spark, source_dir):
    """Land the complaints snapshot, merge the feed into it and put the merged
    table in its place; returns its rows with the side (feed or snapshot) that
    supplied each."""
    t, root = _t(spark, source_dir, "complaints", "complaint_feed"), new_run_dir(spark, "complaint_snapshot")
    replace_table(t["complaints"], root, "complaints")
    snapshot = read_whole_table(spark, root, "complaints", feed.SNAPSHOT_SCHEMA)
    replace_table(feed.complaint_snapshot_merge(snapshot, t["complaint_feed"]), root, "complaints")
    return read_whole_table(spark, root, "complaints", feed.SNAPSHOT_SCHEMA + ", source string")


def feed_snapshot_reconcile_job(spark, source_dir):
    t = _t(spark, source_dir, "complaints", "complaint_feed")
    return feed.feed_snapshot_reconcile(t["complaints"], t["complaint_feed"])


# ---- quality checks ----------------------------------------------------------

def orphan_references_job(spark, source_dir):
    return quality.orphan_references(_t(spark, source_dir, *OPERATIONAL_TABLES))


def label_spelling_report_job(spark, source_dir):
    return quality.label_spelling_report(_t(spark, source_dir, "complaints", "complaint_processes"))


def complaint_id_prefix_job(spark, source_dir):
    c = read_table(spark, source_dir, "complaints")
    return c.select(F.col("id").alias("raw_id"), ensure_prefix("id").alias("normalized_id"))


COMPLAINT_ID_PREFIX_SQL = """
SELECT id AS raw_id, CASE WHEN starts_with(id, 'C-') THEN id ELSE 'C-' || id END AS normalized_id
FROM complaints
"""


def phone_normalize_job(spark, source_dir):
    return quality.phone_normalize(_t(spark, source_dir, "users", "admins"))


def invalid_phone_quarantine_job(spark, source_dir):
    """Quarantine the run date's invalid phones beside the day's load."""
    rows = quality.invalid_phone_quarantine(_t(spark, source_dir, "users", "admins"), DEFAULT_RUN_DATE)
    out = f"{new_run_dir(spark, 'quarantine')}/phone_quarantine/{PARTITION_COLUMN}={DEFAULT_RUN_DATE}"
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def updated_on_day_counts_job(spark, source_dir):
    return quality.updated_on_day_counts(_t(spark, source_dir, *quality.SLICED_TABLES))


def required_columns_check_job(spark, source_dir):
    return dimensions.required_columns_check(_t(spark, source_dir, *OPERATIONAL_TABLES), DEFAULT_RUN_DATE)


# ---- facts and dimensions ---------------------------------------------------

def complaint_facts_job(spark, source_dir):
    """Replace the complaint fact for the run date and return it."""
    t = _t(spark, source_dir, "complaints", "complaint_processes", "users", "admins")
    fact = complaint_facts(t["complaints"], t["complaint_processes"], t["users"], t["admins"],
                           DEFAULT_RUN_DATE)
    root = new_run_dir(spark, "warehouse")
    write_fact(fact, root, "complaint_facts")
    return read_fact(spark, root, "complaint_facts")


def news_facts_job(spark, source_dir):
    """Replace the news fact for the run date and return it."""
    t = _t(spark, source_dir, "news", "categories", "admins")
    fact = news_facts(t["news"], t["categories"], t["admins"], DEFAULT_RUN_DATE)
    root = new_run_dir(spark, "warehouse")
    write_fact(fact, root, "news_facts")
    return read_fact(spark, root, "news_facts")


def _dimension_job(spark, source_dir, table):
    tables = _t(spark, source_dir, *OPERATIONAL_TABLES)
    root = new_run_dir(spark, "warehouse")
    dimensions.load_dimension_day(table, tables, root, DEFAULT_RUN_DATE, on_invalid="fail")
    return read_dimension(spark, root, table, DEFAULT_RUN_DATE, DEFAULT_RUN_DATE)


def dim_complaints_job(spark, source_dir):
    return _dimension_job(spark, source_dir, "dim_complaints")


def dim_users_job(spark, source_dir):
    return _dimension_job(spark, source_dir, "dim_users")


def dim_admins_job(spark, source_dir):
    return _dimension_job(spark, source_dir, "dim_admins")


def dim_complaint_processes_job(spark, source_dir):
    return _dimension_job(spark, source_dir, "dim_complaint_processes")


def dim_news_job(spark, source_dir):
    return _dimension_job(spark, source_dir, "dim_news")


def _all_days_dim_complaints(spark, source_dir) -> str:
    """dim_complaints built for every day in one job; returns the root."""
    root = new_run_dir(spark, "warehouse")
    rows = dim_complaints_rows(read_table(spark, source_dir, "complaints"), None)
    write_dimension_days(rows, root, "dim_complaints", check=False)
    return root


def dim_range_read_job(spark, source_dir):
    """id, description, updated_date over the days from the reply cutoff on."""
    root = _all_days_dim_complaints(spark, source_dir)
    return read_dimension(spark, root, "dim_complaints", replies.DEFAULT_LOOKUP_CUTOFF, None,
                          ["id", "description", PARTITION_COLUMN])


# ---- pipelines ------------------------------------------------------------------

def source_extract_job(spark, source_dir):
    """Land the six sources once for the run and report rows and latest update."""
    _, report = daily.land_sources(spark, _t(spark, source_dir, *OPERATIONAL_TABLES),
                                   f"{new_run_dir(spark, 'landing')}")
    return report


def daily_load_job(spark, source_dir):
    return daily.daily_load(spark, _t(spark, source_dir, *OPERATIONAL_TABLES),
                            new_run_dir(spark, "daily_load"), DEFAULT_RUN_DATE, on_invalid="drop")


def day_range_backfill_job(spark, source_dir):
    root = new_run_dir(spark, "backfill")
    return daily.day_range_backfill(spark, _t(spark, source_dir, *OPERATIONAL_TABLES),
                                    f"{root}/warehouse", DEFAULT_BACKFILL[0], DEFAULT_BACKFILL[1],
                                    "week")


def warehouse_reload_job(spark, source_dir):
    """Fill a warehouse with every day of the dimensions, dropping rows with
    invalid phones, then reload all of it with strict checks."""
    tables, root = _t(spark, source_dir, *OPERATIONAL_TABLES), new_run_dir(spark, "reload")
    daily.in_parallel(lambda table: daily.load_source_days(tables, root, table), DIMENSION_TABLES)
    return daily.warehouse_reload(spark, tables, root)


def linked_accounts_job(spark, source_dir):
    t = _t(spark, source_dir, "users", "complaints")
    return accounts.linked_accounts(t["users"], t["complaints"])


def reply_precedents_job(spark, source_dir):
    t = _t(spark, source_dir, "reply_requests", "complaints", "complaint_processes")
    return precedents.reply_precedents(t["reply_requests"], t["complaints"], t["complaint_processes"])


def staged_csv_export_job(spark, source_dir):
    out = daily.staged_csv_export(_t(spark, source_dir, *OPERATIONAL_TABLES),
                                  new_run_dir(spark, "staging"), DEFAULT_RUN_DATE, on_invalid="drop")
    return spark.createDataFrame(out, "name string, rows bigint")


def staged_csv_read_job(spark, source_dir):
    """Stage the day's complaints as CSV and read it back with its types; the
    partition day comes from the file name."""
    root = new_run_dir(spark, "staging")
    rows = dim_complaints_rows(read_table(spark, source_dir, "complaints"), DEFAULT_RUN_DATE)
    write_staged_csv(rows, root, "dim_complaints", DEFAULT_RUN_DATE)
    back = read_staged_csv(spark, staged_path(root, "dim_complaints", DEFAULT_RUN_DATE), "dim_complaints")
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"),
                                     r"_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv/", 1))
    return back.select("*", day.alias(PARTITION_COLUMN))


def staged_folder_load_job(spark, source_dir):
    root = new_run_dir(spark, "staged_load")
    daily.staged_csv_export(_t(spark, source_dir, *OPERATIONAL_TABLES), f"{root}/staging",
                            DEFAULT_RUN_DATE, on_invalid="drop")
    loaded = daily.staged_folder_load(spark, f"{root}/staging/{DEFAULT_RUN_DATE.isoformat()}",
                                      f"{root}/warehouse")
    return spark.createDataFrame(loaded, "table_name string, rows bigint")


def ordered_fact_export_job(spark, source_dir):
    t = _t(spark, source_dir, *OPERATIONAL_TABLES)
    cf = complaint_facts(t["complaints"], t["complaint_processes"], t["users"], t["admins"],
                         DEFAULT_RUN_DATE)
    nf = news_facts(t["news"], t["categories"], t["admins"], DEFAULT_RUN_DATE)
    return daily.ordered_fact_export(cf, nf, new_run_dir(spark, "export"))


def facts_as_of_day_job(spark, source_dir):
    """Both facts as they stood at the end of the day before the run date."""
    return history.facts_as_of_day(_t(spark, source_dir, *OPERATIONAL_TABLES, "complaint_versions", "news_like_counts"),
                                   DEFAULT_RUN_DATE - dt.timedelta(days=1))


def status_totals_by_day_job(spark, source_dir):
    return history.status_totals_by_day(read_table(spark, source_dir, "complaint_versions"))


def dashboard_extracts_job(spark, source_dir):
    """Dashboard extracts over the warehouse built for the run date (facts)
    and for every day (dimensions)."""
    t = _t(spark, source_dir, *OPERATIONAL_TABLES)
    cf = complaint_facts(t["complaints"], t["complaint_processes"], t["users"], t["admins"],
                         DEFAULT_RUN_DATE)
    nf = news_facts(t["news"], t["categories"], t["admins"], DEFAULT_RUN_DATE)
    return history.dashboard_extracts(cf, nf, dim_complaints_rows(t["complaints"], None),
                                      dimensions.build_dimension("dim_complaint_processes", t, None),
                                      dimensions.build_dimension("dim_news", t, None))


# ---- reply lookups ---------------------------------------------------------------

def reply_lookup_set_job(spark, source_dir):
    """Lookup set read from the dimension, pruned to partitions from the cutoff."""
    root = _all_days_dim_complaints(spark, source_dir)
    dims = read_dimension(spark, root, "dim_complaints", replies.DEFAULT_LOOKUP_CUTOFF)
    return replies.reply_lookup_set(dims, replies.DEFAULT_LOOKUP_CUTOFF)


def reply_lookup_capped_job(spark, source_dir):
    return replies.reply_lookup_capped(reply_lookup_set_job(spark, source_dir))


def complaint_lookup_job(spark, source_dir):
    t = _t(spark, source_dir, "reply_requests", "complaint_feed")
    versions = feed.complaint_daily_versions(t["complaint_feed"])
    return replies.complaint_lookup(t["reply_requests"], versions)


def reply_prompts_job(spark, source_dir):
    t = _t(spark, source_dir, "reply_requests", "complaints")
    resolved = replies.resolve_requests(t["reply_requests"], replies.suggestion_lookup(t["complaints"]))
    return replies.reply_prompts(resolved, replies.OFFICER_REPLY_TEMPLATE)


def reply_markdown_job(spark, source_dir):
    return replies.reply_markdown(read_table(spark, source_dir, "complaints"))


def status_mismatch_job(spark, source_dir):
    t = _t(spark, source_dir, "complaints", "complaint_processes")
    return quality.status_mismatch(t["complaints"], t["complaint_processes"])


def admin_handling_days_job(spark, source_dir):
    t = _t(spark, source_dir, "complaints", "complaint_processes")
    return activity.admin_handling_days(t["complaints"], t["complaint_processes"])


def monthly_settlement_job(spark, source_dir):
    t = _t(spark, source_dir, "complaints", "complaint_processes")
    return activity.monthly_settlement(t["complaints"], t["complaint_processes"])


def category_monthly_likes_job(spark, source_dir):
    t = _t(spark, source_dir, "news", "categories")
    return measures.category_monthly_likes(t["news"], t["categories"])
