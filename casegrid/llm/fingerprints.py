"""Document fingerprints: 128-bit SimHash and search within a Hamming radius."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.ordering import with_next
from casegrid.llm.simhash import hex16, words
from casegrid.sources.workspace import checkpointed

SHINGLE_WORDS = 5
BITS = 128
COUNTERS = 32


def fingerprints(texts: DataFrame, keys: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row for each distinct ``keys``: ``fingerprint``, struct(hi, lo), of
    its ``text``, and ``copies``, how many rows had these keys.

    The text's word shingles vote on 128 bits; a shingle's weight is how often
    it occurs. Rows with equal keys must have equal texts. Equal texts have
    equal fingerprints; NULL and texts without words have 0. Votes are summed
    before the shuffle, so a long text sends as little as a short one.
    """
    start, pair = F.col("__start"), F.lit(0x0000000100000001)
    split = texts.select(*keys, words(F.col("text")).alias("__words"))
    last = F.greatest(F.size("__words") - (shingle_words - 1), F.lit(1))
    shingles = (split.select(*keys, "__words", F.explode(F.sequence(F.lit(1), last)).alias("__start"))
                .select(*keys, (start == 1).cast("long").alias("__first"), (F.size("__words") > 0).alias("__any"),
                        F.xxhash64(F.concat_ws(" ", F.slice("__words", start, shingle_words))).alias("__hi")))
    hashed = shingles.select(*keys, "__first", F.when(F.col("__any"), F.col("__hi")).otherwise(0).alias("hi"),
                             F.when(F.col("__any"), F.xxhash64("__hi")).otherwise(0).alias("lo"))
    # Each sum holds the votes for two bits, 32 places apart.
    votes = [F.sum(F.shiftrightunsigned(half, i).bitwiseAND(pair)).alias(f"__{half}{i}")
             for half in ("hi", "lo") for i in range(COUNTERS)]
    counted = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.sum("__first").alias("copies"), *votes)
    return counted.select(*keys, F.struct(_majority("hi").alias("hi"), _majority("lo").alias("lo")).alias("fingerprint"),
                          "copies")


def _majority(half: str) -> Column:
    """64 bits, each set where more than half of the shingles voted for it."""
    bits = []
    for place in range(64):
        pair = F.col(f"__{half}{place % COUNTERS}")
        count = F.shiftrightunsigned(pair, 32) if place >= COUNTERS else pair.bitwiseAND(F.lit(0xFFFFFFFF))
        bits.append(F.shiftleft((count * 2 > F.col("__n")).cast("long"), place))
    return reduce(Column.bitwiseOR, bits)


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits of two fingerprints."""
    return F.bit_count(a["hi"].bitwiseXOR(b["hi"])) + F.bit_count(a["lo"].bitwiseXOR(b["lo"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def within_radius(queries: DataFrame, known: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """Distinct pairs (query, found, bits) at most ``radius`` bits apart.

    Both tables have a ``fingerprint`` column; repeats and NULL are left out,
    so a text with thousands of copies is one row here. The bits are cut into
    ``radius + spare`` blocks. Each table keys the fingerprints by another
    choice of ``spare`` blocks: up to ``radius`` differing bits leave that many
    blocks equal, so some table brings every match together.
    """
    blocks = radius + spare
    width = 64 // blocks + 1
    folded = [F.xxhash64(F.shiftrightunsigned(F.col("fingerprint.hi"), i * width).bitwiseAND(F.lit((1 << width) - 1)),
                         F.shiftrightunsigned(F.col("fingerprint.lo"), i * width).bitwiseAND(F.lit((1 << width) - 1)))
              for i in range(blocks)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = [F.xxhash64(F.lit(n), *[folded[i] for i in chosen])
                for n, chosen in enumerate(combinations(range(blocks), spare))]
        one = df.where("fingerprint is not null").select("fingerprint").distinct()
        return one.select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("key"))

    near = distance(F.col("query"), F.col("found"))
    return (tables(queries, "query").join(tables(known, "found"), "key").where(near <= radius)
            .select("query", "found", near.alias("bits")).distinct())


def fingerprint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each.

    The edited text replaces the last half of a document with as much of the
    start of the next one (ascending doc_id; the first follows the last).
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: how like the document's fingerprint is to its
    edited text's and to the next document's. NULL texts count as empty.
    """
    docs = (spark.read.parquet(f"{source_dir}/documents.parquet")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    chars = F.char_length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - half), F.substring("next_text", F.lit(1), half))
    by_text = F.sha2("text", 256)
    paired = with_next(docs, "doc_id", [by_text], {"text": "next_text"}).select(
        "doc_id", chars.cast("long").alias("n_chars"), by_text.alias("text_sha256"),
        (F.col("next_text") != F.col("text")).alias("text_ends"), "text", edited.alias("edited"))
    keys = ["doc_id", "n_chars", "text_sha256", "text_ends", "edited_sha256"]
    texts = (paired.withColumn("edited_sha256", F.sha2("edited", 256))
             .select(*keys, F.explode(F.create_map(F.lit("own"), "text", F.lit("edited"), "edited"))
                     .alias("form", "text")))
    forms = fingerprints(texts, [*keys, "form"])
    # Written once, since looking up the next row reads its input several times.
    known = checkpointed(
        forms.groupBy(*keys)
        .agg(F.max(F.when(F.col("form") == "own", F.col("fingerprint"))).alias("fp"),
             F.max(F.when(F.col("form") == "edited", F.col("fingerprint"))).alias("edited_fp"),
             F.max("copies").alias("copies"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    return (with_next(known, "doc_id", ["text_sha256", "text_ends"], {"fp": "next_fp"})
            .select("doc_id", "n_chars", "edited_sha256",
                    F.concat(hex16(F.col("fp.hi")), hex16(F.col("fp.lo"))).alias("fingerprint"),
                    F.concat(hex16(F.col("edited_fp.hi")), hex16(F.col("edited_fp.lo"))).alias("edited_fingerprint"),
                    likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
                    likeness(F.col("fp"), F.col("next_fp")).alias("near_next")))
