"""URL filter: fixed rules first, then rules mined from the URLs they label."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.sources.workspace import checkpointed

ALLOW, BLOCK = "allow", "block"
# Host, start of the path, verdict. The longest rule that fits a URL decides.
RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.6
VERDICT = "verdict="


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def fixed_rule(host: Column, path: Column) -> Column:
    """struct(rule, verdict) of the longest rule that fits; NULL if none does."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for own, start, verdict in sorted(RULES, key=lambda r: len(r[0] + r[1])):
        fits = (F.concat(F.lit("."), host).endswith(f".{own}")) & path.startswith(start)
        fitting = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))
                         ).otherwise(fitting)
    return fitting


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels and the words of the path.

    Numbers are replaced by their length, so that ids don't hide what URLs share.
    """
    words = F.split(F.lower(path), "[^\\p{L}\\p{N}]+")
    named = F.transform(F.split(host, "\\."), lambda x: F.concat(F.lit("host:"), x))
    shaped = F.transform(words, lambda x: F.concat(
        F.lit("path:"), F.when(x.rlike("^[0-9]+$"), F.concat(F.lit("#"), F.length(x))).otherwise(x)))
    return F.array_distinct(F.filter(F.concat(named, shaped), lambda x: ~x.isin("host:", "path:")))


def token_groups(labelled: DataFrame, min_support: float) -> Column:
    """The groups of a row's ``tokens``, each named by its first token.

    Tokens that all the same labelled URLs have form a group: any of them
    foretells what all do, so one item stands for them, where mining would count
    each of their combinations. Tokens of less support are in no rule, so they
    have no group.
    """
    urls = labelled.groupBy("tokens").agg(F.count(F.lit(1)).alias("n"))
    # The others are few: each takes its share of all URLs.
    frequent = (urls.select("n", F.xxhash64("tokens").alias("url"), F.explode("tokens").alias("token"))
                .groupBy("token").agg(F.sum("n").alias("n"), F.bit_xor("url").alias("urls"))
                .where(F.col("n") >= min_support * labelled.count()))
    groups = frequent.groupBy("urls", "n").agg(F.min("token").alias("name"), F.collect_list("token").alias("tokens")).collect()
    if not groups:
        return F.array().cast("array<string>")
    names = F.create_map(*[F.lit(x) for g in groups for token in g["tokens"] for x in (token, g["name"])])
    return F.array_distinct(F.array_compact(F.transform("tokens", lambda t: F.try_element_at(names, t))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(needs, verdict, confidence, support) of the token sets that foretell a verdict.

    ``labelled`` has ``tokens`` and ``verdict``. A set that is less sure than
    the verdict's share of all rows (lift below 1) is left out.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    decided = F.get("consequent", F.lit(0))
    return (model.associationRules.where(decided.startswith(VERDICT) & (F.col("lift") > 1))
            .select(F.array_sort("antecedent").alias("needs"),
                    F.substring(decided, len(VERDICT) + 1, 10).alias("verdict"), "confidence", "support"))


def judge(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, mined) for distinct rows of host, path and tokens.

    The surest rule whose tokens a URL has decides; more support, then more
    tokens, then ``block`` settle ties. An inverted index from each rule's
    rarest token finds the candidates. URLs that no rule fits are missing.
    """
    held = urls.select("host", "path", "tokens", F.explode("tokens").alias("token"))
    # A rule with a token that no URL has fits none.
    index = (rules.withColumn("token", F.explode("needs")).join(held.groupBy("token").count(), "token")
             .groupBy(*rules.columns).agg(F.min_by("token", "count").alias("token")))
    order = F.struct("confidence", "support", F.size("needs").alias("size"), "verdict")
    return (held.join(index, "token").where(F.size(F.array_except("needs", "tokens")) == 0)
            .groupBy("host", "path").agg(F.max_by("verdict", order).alias("mined")))


def filter_urls(pages: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of each row's url.

    The fixed rules label the URLs that they fit. Rules mined from those judge
    the others; what no rule fits is allowed. NULL urls have an empty host.
    """
    host, path = url_parts(F.col("url"))
    parsed = checkpointed(pages.select("page_id", host.alias("host"), path.alias("path"))
                          .withColumn("fixed", fixed_rule(F.col("host"), F.col("path"))))
    tokens = url_tokens(F.col("host"), F.col("path")).alias("tokens")
    labelled = parsed.where("fixed is not null").select(tokens, F.col("fixed.verdict").alias("verdict"))
    others = parsed.where("fixed is null").select("host", "path", tokens).distinct()
    groups = token_groups(labelled, MIN_SUPPORT).alias("tokens")
    mined = judge(others.select("host", "path", groups), mine_rules(labelled.select(groups, "verdict")))
    return (parsed.join(mined, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("fixed.rule").alias("rule"),
                    F.coalesce("fixed.verdict", "mined", F.lit(ALLOW)).alias("verdict")))


def url_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return filter_urls(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url"))
