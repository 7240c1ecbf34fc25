"""Language identification with hyperdimensional letter-trigram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.held import held

DIMENSIONS = 512
CLASSES = 192
HELD_TRIGRAMS = 16_384
AT_ONCE = 4096
SAMPLE = 20_000
LANGUAGE_SAMPLE = 1_000
SEED = 7
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """For each code point: 0 unless it is a letter, else the class of its lower case.

    Lower-case Latin letters all have a class of their own.
    """
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            table[code] = 1 + ord(c.lower()[0]) % (CLASSES - 1)
    return table


class TrigramVectors:
    """Vectors of letter trigrams, made when first seen.

    Each letter class has a random vector of 1 and -1. A trigram binds its
    letters' vectors by multiplication, each rotated by its place. The first
    ``HELD_TRIGRAMS`` are kept, the others made anew each time.
    """

    def __init__(self) -> None:
        self.letters = np.random.default_rng(SEED).choice([-1.0, 1.0], (CLASSES, DIMENSIONS)).astype(np.float32)
        self.rows = np.full(CLASSES**3, -1, np.int32)
        self.vectors, self.held = np.zeros((HELD_TRIGRAMS, DIMENSIONS), np.float32), 0
        self.rolled = np.roll(self.letters, 2, axis=1), np.roll(self.letters, 1, axis=1)

    def _make(self, trigrams: np.ndarray) -> np.ndarray:
        first, second, third = trigrams // CLASSES**2, trigrams // CLASSES % CLASSES, trigrams % CLASSES
        return self.rolled[0][first] * self.rolled[1][second] * self.letters[third]

    def bundle(self, trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of the vectors of distinct trigrams, some thousands at a time."""
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(trigrams), AT_ONCE):
            some, weight = trigrams[at:at + AT_ONCE], weights[at:at + AT_ONCE]
            new = some[self.rows[some] < 0][:HELD_TRIGRAMS - self.held]
            if len(new):
                self.rows[new] = np.arange(self.held, self.held + len(new))
                self.vectors[self.held:self.held + len(new)] = self._make(new)
                self.held += len(new)
            known = self.rows[some] >= 0
            total += weight[known] @ self.vectors[self.rows[some[known]]]
            if not known.all():
                total += weight[~known] @ self._make(some[~known])
        return total


def profile(text: str | None) -> np.ndarray | None:
    """The text's bundled trigram vectors at length 1; None without a letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = letter_classes()[codes]
    if not classes.any():
        return None
    # Runs of other characters become one word boundary.
    padded = np.concatenate([[0], classes, [0]]).astype(np.int64)
    padded = padded[np.concatenate([[True], (padded[1:] > 0) | (padded[:-1] > 0)])]
    trigrams, counts = np.unique((padded[:-2] * CLASSES + padded[1:-1]) * CLASSES + padded[2:], return_counts=True)
    bundle = held("trigrams", TrigramVectors).bundle(trigrams, np.sqrt(counts, dtype=np.float32))
    return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


def learn_prototypes(examples: DataFrame, sample: int = SAMPLE,
                     language_sample: int = LANGUAGE_SAMPLE) -> dict[str, np.ndarray]:
    """One prototype for each value of ``lang``: the bundle of its texts' profiles.

    About ``sample`` rows are read, chosen by a hash, and of each language about
    ``language_sample`` at least or all it has, so that a rare one is learned
    from a table of any size. Rows without a language, text or letter teach
    nothing. Only sums of vectors reach the driver.
    """
    known = examples.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    share = sample / max(known.count(), 1)
    shares = known.groupBy("lang").agg(F.greatest(F.lit(share), language_sample / F.count(F.lit(1))).alias("share"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53))
    chosen = known.join(F.broadcast(shares), "lang").where(place < F.col("share"))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (p := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + p
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})

    parts = chosen.select("text", "lang").repartition(64).mapInPandas(bundle, "lang string, bundle array<double>")
    prototypes: dict[str, np.ndarray] = {}
    for lang, part in parts.collect():
        prototypes[lang] = prototypes.get(lang, 0) + np.array(part)
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items())}


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """struct(lang, score): the language of the closest prototype and its cosine.

    Texts that are NULL or have no letter get ``und`` and 0, as does every
    text if no language has been learned.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            p = profile(text) if names else None
            likeness = [] if p is None else matrix @ p
            best = int(np.argmax(likeness)) if len(likeness) else -1
            out.append((UNKNOWN, 0.0) if best < 0 else (names[best], float(np.clip(likeness[best], 0, 1))))
        return pd.DataFrame(out, columns=["lang", "score"])

    return nearest(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that no model here learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of all documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    prototypes = learn_prototypes(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language(F.col("text"), prototypes).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
