"""SimHash as column expressions: hashes of word shingles vote on each bit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = "[\\x20\\x09-\\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """Words between ASCII white space, A-Z in lower case; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, SPACES), lambda w: w != "")


def shingle_hashes(text: Column, length: int) -> Column:
    """XXH64 (seed 42) of each run of ``length`` words, repeats included.

    A text of fewer words has one shingle, a text without words none.
    """
    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (length - 1), F.lit(1)))
        each = F.transform(starts, lambda i: F.xxhash64(F.concat_ws(" ", F.slice(w, i, length))))
        return F.when(F.size(w) > 0, each).otherwise(F.array().cast("array<bigint>"))

    return bound(words(text), hashes)


def majority_bits(hashes: Column) -> Column:
    """64 bits, each set where more than half of the hashes have it set.

    Thirty-two counters hold the votes for two bits each, so one pass over
    the hashes counts all of them. No hashes give 0.
    """
    pair = F.lit(0x0000000100000001)
    zero = F.struct(F.lit(0).cast("long").alias("n"), *[F.lit(0).cast("long").alias(f"c{i}") for i in range(32)])

    def add(votes: Column, h: Column) -> Column:
        return F.struct((votes["n"] + 1).alias("n"), *[
            (votes[f"c{i}"] + F.shiftrightunsigned(h, i).bitwiseAND(pair)).alias(f"c{i}") for i in range(32)])

    def decide(votes: Column) -> Column:
        bits = F.lit(0).cast("long")
        for i in range(32):
            low, high = votes[f"c{i}"].bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(votes[f"c{i}"], 32)
            for count, place in ((low, i), (high, i + 32)):
                mask = 1 << place if place < 63 else -2**63
                bits = bits.bitwiseOR(F.when(count * 2 > votes["n"], F.lit(mask)).otherwise(F.lit(0)).cast("long"))
        return bits

    return F.aggregate(hashes, zero, add, decide)


def hex16(bits: Column) -> Column:
    """Sixteen lower-case hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
