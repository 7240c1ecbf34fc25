"""Facts as of a past day, and the summaries behind the dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.dates import day_end, to_day
from casegrid.functions.ids import ensure_prefix
from casegrid.operators.measures import complaint_step_times, process_time
from casegrid.plans.facts import COMPLAINT_FACT_COLUMNS, NEWS_FACT_COLUMNS, complaint_facts, news_facts


def sources_as_of(tables: dict[str, DataFrame], day: dt.date | str) -> dict[str, DataFrame]:
    """The sources as they stood at the end of ``day``.

    A complaint is its newest recorded version by then, and a news item has
    the likes last counted by then (NULL if none were). Steps and news created
    later are left out; those without a creation time stay. Users, admins and
    categories have no history and count in full.
    """
    end = day_end(day)

    def created(df: DataFrame) -> DataFrame:
        return df.where(F.coalesce(F.col("created_at") < end, F.lit(True)))

    version = F.struct("recorded_at", "version_id", "user_id", "type", "status", "deleted_at")
    complaints = (tables["complaint_versions"].where(F.col("recorded_at") < end)
                  .groupBy(F.col("complaint_id").alias("id")).agg(F.max(version).alias("v"))
                  .select("id", "v.user_id", "v.type", "v.status", "v.deleted_at"))
    likes = (tables["news_like_counts"].where(F.col("counted_at") < end)
             .groupBy(F.col("news_id").alias("id"))
             .agg(F.max(F.struct("counted_at", "reading_id", "total_likes")).alias("v"))
             .select("id", "v.total_likes"))
    return tables | {"complaints": complaints, "complaint_processes": created(tables["complaint_processes"]),
                     "news": created(tables["news"]).drop("total_likes").join(likes, "id", "left")}


def facts_as_of_day(tables: dict[str, DataFrame], day: dt.date | str) -> DataFrame:
    """Both facts as of the end of ``day``, stamped with that day, in one table.

    ``fact`` is complaint or news and ``row_id`` the step or news id; columns
    that the other fact alone has are NULL.
    """
    s = sources_as_of(tables, day)
    complaint = complaint_facts(s["complaints"], s["complaint_processes"], s["users"], s["admins"], day)
    news = news_facts(s["news"], s["categories"], s["admins"], day)
    rows = (complaint.withColumnRenamed("complaint_process_id", "row_id").withColumn("fact", F.lit("complaint"))
            .unionByName(news.withColumnRenamed("news_id", "row_id").withColumn("fact", F.lit("news")),
                         allowMissingColumns=True))
    measures = [c for c in COMPLAINT_FACT_COLUMNS + NEWS_FACT_COLUMNS
                if c not in ("user_id", "complaint_id", "complaint_process_id", "admin_id", "news_id", "updated_at")]
    return rows.select("fact", "row_id", "user_id", "complaint_id", "admin_id", *measures, "updated_at")


def status_totals_by_day(versions: DataFrame) -> DataFrame:
    """Complaints in each status at the end of every day, and how many of them
    were deleted by then.

    Each complaint keeps its newest version of a day. A change of state moves
    it from one status to another, so running totals of the moves give the
    counts, and each total is repeated until the status changes again. The
    windows see at most one row per day for a complaint or a status. Statuses
    are in lower case; NULL is one of its own.
    """
    state = F.struct(F.lower("status").alias("status"), F.col("deleted_at").isNotNull().cast("long").alias("deleted"))
    daily = (versions.groupBy("complaint_id", to_day("recorded_at").alias("day"))
             .agg(F.max(F.struct("recorded_at", "version_id", state.alias("state"))).alias("newest"))
             .select("complaint_id", "day", F.col("newest.state").alias("state")))
    before = F.lag("state").over(Window.partitionBy("complaint_id").orderBy("day"))
    one = F.lit(1).cast("long")
    moves = (daily.withColumn("before", before)
             .select("day", F.explode(F.array(F.struct("state", one.alias("n")),
                                              F.struct(F.col("before").alias("state"), (-one).alias("n")))).alias("m"))
             .where("m.state is not null")
             .groupBy(F.col("m.state.status").alias("status"), "day")
             .agg(F.sum("m.n").alias("n"), F.sum(F.col("m.n") * F.col("m.state.deleted")).alias("d")))
    last = versions.agg(F.max(to_day("recorded_at")).alias("last"))
    by_day = Window.partitionBy("status").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (moves.crossJoin(F.broadcast(last))
            .select("status", "day", F.sum("n").over(so_far).alias("complaints"), F.sum("d").over(so_far).alias("deleted"),
                    F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "last").alias("until"))
            .where("complaints > 0")
            .select(F.explode(F.sequence("day", "until")).alias("day"), "status", "complaints", "deleted"))


def monthly_handling(complaint_fact: DataFrame, dim_complaints: DataFrame, dim_steps: DataFrame) -> DataFrame:
    """Per month of filing (from the newest dimension version of each
    complaint that has fact rows): complaints handled, processing steps,
    complaints both verified and closed, and the mean and maximum of their
    handling days."""
    finished = (complaint_step_times(dim_steps.withColumn("complaint_id", ensure_prefix("complaint_id")))
                .where("verified_at is not null and closed_at is not null")
                .select("complaint_id", process_time().alias("process_time")))
    per_complaint = (complaint_fact.groupBy("complaint_id").agg(F.count(F.lit(1)).alias("steps"))
                     .join(finished, "complaint_id", "left"))
    filed = (dim_complaints.groupBy("id")
             .agg(F.max(F.struct("updated_date", "created_at")).alias("v"))
             .select(F.col("id").alias("complaint_id"), F.col("v.created_at").alias("created_at")))
    joined = per_complaint.join(filed, "complaint_id", "left")
    return (joined.groupBy(F.trunc(to_day("created_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("complaints"), F.sum("steps").alias("steps"),
                 F.count("process_time").alias("with_process_time"),
                 F.avg("process_time").alias("avg_process_days"),
                 F.max("process_time").alias("max_process_days")))


STATUS_MEASURES = ["total_complaints", "sum_verification", "sum_onprogress", "sum_resolved",
                   "sum_rejected", "sum_deleted", "sum_public", "sum_private"]


def dashboard_extracts(complaint_fact: DataFrame, news_fact: DataFrame, dim_complaints: DataFrame,
                       dim_steps: DataFrame, dim_news: DataFrame) -> DataFrame:
    """The summaries behind the dashboards, in one long table (extract,
    period, label, value) that a BI tool can pivot:

    * ``monthly_handling`` - per month of filing: complaints, steps,
      complaints verified and closed, mean and maximum handling days;
    * ``status_snapshot`` - the table-wide counts carried by the complaint
      fact (all, by newest status, deleted, public, private);
    * ``category_likes`` - likes of news per category and month of creation,
      from the news dimension;
    * ``category_extremes`` - likes of the least and the most followed
      category, from the news fact.
    All inputs are warehouse tables, so the extract is refreshed by re-running
    it after each load.
    """
    def long(df: DataFrame, extract: str, period, labels: list[str]) -> DataFrame:
        return (df.select(period.alias("period"), *[F.col(c).cast("double").alias(c) for c in labels])
                .unpivot("period", labels, "label", "value")
                .select(F.lit(extract).alias("extract"), "period", "label", "value"))

    monthly = long(monthly_handling(complaint_fact, dim_complaints, dim_steps), "monthly_handling", F.col("month"),
                   ["complaints", "steps", "with_process_time", "avg_process_days", "max_process_days"])
    snapshot = long(complaint_fact.select(*STATUS_MEASURES).limit(1), "status_snapshot",
                    F.lit(None).cast("date"), STATUS_MEASURES)
    likes = (dim_news.groupBy("category", F.trunc(to_day("created_at"), "month").alias("period"))
             .agg(F.sum("total_likes").cast("double").alias("value"))
             .select(F.lit("category_likes").alias("extract"), "period",
                     F.col("category").alias("label"), "value"))
    extremes = (news_fact.select("least_followed_category", "least_followed_category_likes",
                                 "most_followed_category", "most_followed_category_likes").limit(1))
    extremes = extremes.select(F.explode(F.array(
        F.struct(F.concat(F.lit("least: "), F.col("least_followed_category")).alias("label"),
                 F.col("least_followed_category_likes").cast("double").alias("value")),
        F.struct(F.concat(F.lit("most: "), F.col("most_followed_category")).alias("label"),
                 F.col("most_followed_category_likes").cast("double").alias("value")))).alias("e")).select(
        F.lit("category_extremes").alias("extract"), F.lit(None).cast("date").alias("period"), "e.label",
        "e.value")
    return monthly.unionByName(snapshot).unionByName(likes).unionByName(extremes)
