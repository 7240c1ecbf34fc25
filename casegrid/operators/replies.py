"""Drafting replies to complaints with a caller-supplied text model.

A table of reply requests is resolved against a lookup set of complaint
descriptions, each found description is placed into a prompt template, every
*distinct* prompt is sent to the model once, and the replies are written out
before they are joined back to the requests. Requests that are not found
never reach the model.

The model is given as a factory, ``model_factory() -> generate``, where
``generate(prompt: str) -> str``. The factory runs on the executors, once per
task, so clients and credentials are created where they are used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.functions.dates import day_start
from casegrid.functions.ids import ensure_prefix
from casegrid.functions.text import markdown_quote, render_prompt, reply_json
from casegrid.operators.feed import COMPLAINT_DAILY_VERSIONS_SQL
from casegrid.operators.skew import salted_join
from casegrid.sources.workspace import checkpointed, new_run_dir

ModelFactory = Callable[[], Callable[[str], str]]

# Reply given when a request's complaint cannot be found or has no text.
NOT_FOUND_REPLY = "Complaint ID not found in the dataset."
# Reply given for a found complaint whose model call failed.
MODEL_FAILED_REPLY = "A reply could not be drafted for this complaint; please answer it by hand."
# Complaints updated before this day are not offered for replies.
DEFAULT_LOOKUP_CUTOFF = dt.date(2024, 4, 17)
# Interactive lookups are capped at this many rows.
DEFAULT_LOOKUP_CAP = 1000


@dataclass(frozen=True)
class ReplyTemplate:
    """Prompt text placed before and after the complaint, verbatim."""
    before: str
    after: str


# Two templates: a reply to send, and an informal suggested answer.
OFFICER_REPLY_TEMPLATE = ReplyTemplate(
    before=("You are an officer of a provincial public-complaints office. "
            "A resident has filed the following complaint:\n"),
    after="\nWrite the reply you would send to this resident about their complaint.",
)
SUGGESTED_ANSWER_TEMPLATE = ReplyTemplate(
    before=("You handle residents' complaints for a provincial government office. "
            "This complaint has just come in:\n"),
    after=("\nHow would you answer the person who filed it? Give a suggested answer, "
           "informal rather than a formal letter."),
)

# Replies are stored each time about this many prompts have been sent.
PROMPTS_AT_ONCE = 10_000
# Prompts are written in this many parts, the smallest step of a run.
PROMPT_PARTS = 64

GENERATED_SCHEMA = "prompt_key string, prompt string, reply string, error string"


def newest_description(versions: DataFrame) -> DataFrame:
    """Per dimension id, the description of the version with the latest
    ``updated_date``, then latest ``updated_at``."""
    newest = F.max(F.struct("updated_date", "updated_at", "description")).alias("v")
    return versions.groupBy("id").agg(newest).select(
        "id", F.col("v.description").alias("description"), F.col("v.updated_date").alias("updated_date"))


def reply_lookup_set(dim_complaints: DataFrame,
                     cutoff: dt.date | str = DEFAULT_LOOKUP_CUTOFF) -> DataFrame:
    """Newest version of each complaint updated on or after ``cutoff``.

    ``dim_complaints`` is a dimension read (partition-pruned by
    ``read_dimension(first_day=cutoff)``) or dimension rows built from the
    source; the filter is repeated here so either input gives the same set."""
    recent = dim_complaints.where(F.col("updated_date") >= F.lit(str(cutoff)).cast("date"))
    return newest_description(recent).select("id", "description", "updated_date")


def reply_lookup_set_sql(cutoff: str = DEFAULT_LOOKUP_CUTOFF.isoformat()) -> str:
    return f"""
WITH d AS (SELECT CASE WHEN starts_with(id, 'C-') THEN id ELSE 'C-' || id END AS id,
                  NULLIF(description, '') AS description, updated_at, CAST(updated_at AS DATE) AS updated_date
           FROM complaints WHERE updated_at >= TIMESTAMP '{cutoff} 00:00:00')
SELECT id, description, updated_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC, updated_at DESC,
                                                   description DESC NULLS LAST) rn FROM d) t
WHERE rn = 1
"""


def reply_lookup_capped(lookup: DataFrame, cap: int = DEFAULT_LOOKUP_CAP) -> DataFrame:
    """At most ``cap`` rows of the lookup set, for interactive use. The cap is
    the feature; which rows are kept is unspecified."""
    return lookup.limit(cap)


def _split_on_key(requests: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Requests whose key can match (non-NULL, non-empty) and the rest.

    Keeping NULL and empty keys out of the join stops them from piling up in
    a single join partition."""
    usable = F.coalesce(F.col(key) != "", F.lit(False))
    return requests.where(usable), requests.where(~usable)


def complaint_lookup(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Each request's typed id matched exactly against dimension versions;
    ``found`` when any version matches, with the newest version's text."""
    newest = newest_description(versions).select(
        F.col("id").alias("complaint_id"), "description", F.lit(True).alias("found"))
    matchable, rest = _split_on_key(requests.select("request_id", "complaint_id"), "complaint_id")
    hit = salted_join(matchable, newest, "complaint_id", "left").select(
        "request_id", "complaint_id", F.coalesce("found", F.lit(False)).alias("found"), "description")
    miss = rest.select("request_id", "complaint_id", F.lit(False).alias("found"),
                       F.lit(None).cast("string").alias("description"))
    return hit.unionByName(miss)


def suggestion_lookup(complaints: DataFrame,
                      cutoff: dt.date | str = DEFAULT_LOOKUP_CUTOFF) -> DataFrame:
    """Complaints updated on or after ``cutoff``, keyed by normalised id; when
    two raw ids normalise alike, the newer update wins."""
    recent = complaints.where(F.col("updated_at") >= day_start(cutoff))
    newest = F.max(F.struct("updated_at", "description")).alias("v")
    return (recent.groupBy(ensure_prefix("id").alias("id")).agg(newest)
            .select("id", F.col("v.description").alias("description")))


def resolve_requests(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """request_id, complaint_id (as typed), found and complaint text. Found
    means an exact match whose description is neither NULL nor empty.
    Popular complaints are salted in the join."""
    keyed = lookup.select(F.col("id").alias("complaint_id"), F.col("description").alias("complaint"))
    matchable, rest = _split_on_key(requests.select("request_id", "complaint_id"), "complaint_id")
    hit = salted_join(matchable, keyed, "complaint_id", "left")
    found = F.coalesce(F.col("complaint") != "", F.lit(False))
    hit = hit.select("request_id", "complaint_id", found.alias("found"),
                     F.when(found, F.col("complaint")).alias("complaint"))
    miss = rest.select("request_id", "complaint_id", F.lit(False).alias("found"),
                       F.lit(None).cast("string").alias("complaint"))
    return hit.unionByName(miss)


def reply_prompts(resolved: DataFrame, template: ReplyTemplate = OFFICER_REPLY_TEMPLATE) -> DataFrame:
    """One prompt per found request: the template around the complaint text."""
    return resolved.where(F.col("found")).select(
        "request_id", render_prompt("complaint", template.before, template.after).alias("prompt"))


def prompt_key(prompt: str = "prompt"):
    """Join key of a prompt: SHA-256 of its text."""
    return F.sha2(F.col(prompt), 256)


def _generate_partition(model_factory: ModelFactory):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = model_factory()
        for pdf in batches:
            replies, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    text = generate(prompt)
                    replies.append(None if text is None else str(text))
                    errors.append(None if text is not None else "model returned no text")
                except Exception as exc:  # one failed prompt must not fail the job
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"prompt_key": pdf["prompt_key"], "prompt": pdf["prompt"],
                                "reply": replies, "error": errors})
    return run


def read_generated(spark, output_path: str) -> DataFrame | None:
    """One row per prompt sent so far: its reply, or the error of a prompt that
    has failed every time. None before the first run."""
    try:
        stored = spark.read.schema(GENERATED_SCHEMA).parquet(output_path)
    except AnalysisException:
        return None
    return (stored.groupBy("prompt_key")
            .agg(F.max("prompt").alias("prompt"), F.max("reply").alias("reply"), F.max("error").alias("error"))
            .withColumn("error", F.when(F.col("reply").isNull(), F.col("error"))))


def _prompt_chunks(prompts: DataFrame, prompts_at_once: int) -> Iterator[DataFrame]:
    """The prompts, written once, in chunks of about that many. There are at
    most ``PROMPT_PARTS`` chunks, and one if there are no prompts."""
    spark, path = prompts.sparkSession, new_run_dir(prompts.sparkSession, "prompts")
    part = F.pmod(F.xxhash64("prompt_key"), F.lit(PROMPT_PARTS)).cast("int")
    (prompts.withColumn("part", part).hint("rebalance", F.col("part"))
     .write.partitionBy("part").parquet(path))
    written = spark.read.schema("prompt_key string, prompt string, part int").parquet(path)
    chunks, size = [[]], 0
    for part, n in sorted(written.groupBy("part").count().collect()):
        if size >= prompts_at_once:
            chunks.append([])
            size = 0
        chunks[-1].append(part)
        size += n
    for parts in chunks:
        yield written.where(F.col("part").isin(parts)).drop("part")


def batch_generate(prompts: DataFrame, model_factory: ModelFactory, output_path: str,
                   max_concurrency: int = 8, prompts_at_once: int = PROMPTS_AT_ONCE) -> DataFrame:
    """Send every distinct prompt to the model once and store the replies.

    * Prompts already answered in ``output_path`` are skipped, so a rerun
      after a failure resumes instead of paying for the same calls again.
      Prompts whose call failed are sent again.
    * Replies are stored after every ``prompts_at_once`` prompts or so, so a
      run that is killed loses only the calls of its last chunk.
    * ``max_concurrency`` tasks run the model, each calling it sequentially,
      which bounds the load on the model service.
    * Replies are written before being returned (``mapInPandas`` would call
      the model again on every action otherwise).
    * A failing call yields ``reply`` NULL and the message in ``error``.
    Returns the stored table: prompt_key, prompt, reply, error.
    """
    spark = prompts.sparkSession
    distinct = (prompts.where(F.col("prompt").isNotNull()).select("prompt").distinct()
                .select(prompt_key().alias("prompt_key"), "prompt"))
    done = read_generated(spark, output_path)
    todo = distinct.join(done.where("reply is not null"), "prompt_key", "left_anti") if done is not None else distinct
    for chunk in _prompt_chunks(todo, prompts_at_once):
        (chunk.repartition(max_concurrency, "prompt_key")
         .mapInPandas(_generate_partition(model_factory), GENERATED_SCHEMA)
         .write.mode("append").parquet(output_path))
    return read_generated(spark, output_path)


def draft_replies(requests: DataFrame, lookup: DataFrame, model_factory: ModelFactory, output_path: str,
                  template: ReplyTemplate = OFFICER_REPLY_TEMPLATE, max_concurrency: int = 8) -> DataFrame:
    """request_id, complaint_id, found, complaint and reply of every request.

    The texts of the requested complaints are looked up and written once;
    prompts and answers both come from there. A request whose complaint isn't
    found gets the fixed not-found text, one whose model call failed a fixed
    fallback, never NULL.
    """
    matchable, rest = _split_on_key(requests.select("request_id", "complaint_id"), "complaint_id")
    asked = matchable.select(F.col("complaint_id").alias("id")).distinct()
    texts = checkpointed(lookup.where("description != ''").select("id", "description").join(asked, "id", "left_semi"))
    prompts = texts.select(F.col("id").alias("complaint_id"), F.col("description").alias("complaint"),
                           render_prompt("description", template.before, template.after).alias("prompt"))
    generated = batch_generate(prompts, model_factory, output_path, max_concurrency)
    # Many complaints can share one text, and many requests one complaint.
    replied = salted_join(prompts.select("complaint_id", "complaint", prompt_key().alias("prompt_key")),
                          generated.select("prompt_key", "reply"), "prompt_key", "left")
    answers = replied.select("complaint_id", "complaint", F.coalesce("reply", F.lit(MODEL_FAILED_REPLY)).alias("reply"))
    return (salted_join(matchable, answers, "complaint_id", "left").unionByName(rest, allowMissingColumns=True)
            .select("request_id", "complaint_id", F.col("complaint").isNotNull().alias("found"), "complaint",
                    F.coalesce("reply", F.lit(NOT_FOUND_REPLY)).alias("reply")))


def reply_suggestions(requests: DataFrame, complaints: DataFrame, model_factory: ModelFactory,
                      output_path: str, template: ReplyTemplate = OFFICER_REPLY_TEMPLATE,
                      cutoff: dt.date | str = DEFAULT_LOOKUP_CUTOFF,
                      max_concurrency: int = 8) -> DataFrame:
    """Answer a whole table of reply requests in one run."""
    return draft_replies(requests, suggestion_lookup(complaints, cutoff), model_factory, output_path, template,
                         max_concurrency)


def quoted_reply_drafts(requests: DataFrame, complaints: DataFrame, model_factory: ModelFactory,
                        output_path: str, cutoff: dt.date | str = DEFAULT_LOOKUP_CUTOFF) -> DataFrame:
    """An informal suggested answer to every request, also as a Markdown quote.

    ``prompt`` is NULL where no complaint was found; the model isn't called
    for those.
    """
    template = SUGGESTED_ANSWER_TEMPLATE
    drafts = reply_suggestions(requests, complaints, model_factory, output_path, template, cutoff)
    prompt = render_prompt("complaint", template.before, template.after)
    return drafts.select("request_id", "complaint_id", "found", F.when(F.col("found"), prompt).alias("prompt"),
                         "reply", markdown_quote("reply").alias("quoted_reply"))


def reply_resolution_sql(cutoff: str = DEFAULT_LOOKUP_CUTOFF.isoformat()) -> str:
    """request_id, complaint_id, found, complaint of each request."""
    return f"""
WITH l AS (SELECT id, description FROM (
             SELECT CASE WHEN starts_with(id, 'C-') THEN id ELSE 'C-' || id END AS id, description,
                    row_number() OVER (PARTITION BY CASE WHEN starts_with(id, 'C-') THEN id ELSE 'C-' || id END
                                       ORDER BY updated_at DESC, description DESC NULLS LAST) rn
             FROM complaints WHERE updated_at >= TIMESTAMP '{cutoff} 00:00:00') t WHERE rn = 1)
SELECT r.request_id, r.complaint_id,
       COALESCE(l.description <> '', false) AS found,
       CASE WHEN l.description <> '' THEN l.description END AS complaint
FROM reply_requests r LEFT JOIN l ON l.id = r.complaint_id
"""


def reply_json_export(suggestions: DataFrame) -> DataFrame:
    """request_id and a JSON object {"hasil": reply, "complaint": text}."""
    return suggestions.select("request_id", reply_json("reply", "complaint").alias("payload"))


def reply_markdown(complaints: DataFrame) -> DataFrame:
    """Descriptions rendered as Markdown quote blocks (a stand-in for replies
    when checking the formatting at scale)."""
    return complaints.select("id", markdown_quote("description").alias("quoted"))


REPLY_MARKDOWN_SQL = r"""
SELECT id, CASE WHEN description IS NULL THEN NULL ELSE
  '> ' || regexp_replace(
      CASE WHEN ends_with(replace(description, '•', '  *'), chr(10))
           THEN left(replace(description, '•', '  *'), length(replace(description, '•', '  *')) - 1)
           ELSE replace(description, '•', '  *') END,
      chr(10), chr(10) || '> ', 'g')
  || CASE WHEN ends_with(description, chr(10)) THEN chr(10) ELSE '' END END AS quoted
FROM complaints
"""


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def complaint_lookup_sql() -> str:
    return f"""
WITH v AS ({COMPLAINT_DAILY_VERSIONS_SQL}),
newest AS (SELECT id, description FROM (
  SELECT id, description, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC, updated_at DESC,
                                                 description DESC NULLS LAST) rn FROM v) t WHERE rn = 1)
SELECT r.request_id, r.complaint_id, n.id IS NOT NULL AS found, n.description
FROM reply_requests r LEFT JOIN newest n ON n.id = r.complaint_id
"""


def reply_prompts_sql(template: ReplyTemplate = OFFICER_REPLY_TEMPLATE,
                      cutoff: str = DEFAULT_LOOKUP_CUTOFF.isoformat()) -> str:
    return f"""
SELECT request_id, {_sql_text(template.before)} || complaint || {_sql_text(template.after)} AS prompt
FROM ({reply_resolution_sql(cutoff)}) t WHERE found
"""
