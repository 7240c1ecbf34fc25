"""Fill-in-the-middle forms of texts, made through seekable compressed frames.

A text is stored as zstandard frames that each decompress alone, with the
number of units and characters up to the end of each. To cut a text, only the
frames that hold the cuts are opened; all others move as they are. Digests
stream over the frames in order, so a long text is never held whole.

A unit is a word with the white space before it, or the white space that ends
a text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.sources.workspace import new_run_dir

SEED = 42
FIM_PERCENT, SPM_PERCENT = 50, 80
FRAME_BYTES = 1 << 15
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FRAMES = "units array<bigint>, chars array<bigint>, frames array<binary>, marked boolean"
ARRANGED = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output array<binary>"

pack = zstandard.ZstdCompressor(level=1).compress
unpack = zstandard.ZstdDecompressor().decompress
MARKERS = {marker: pack(marker) for marker in (PREFIX, SUFFIX, MIDDLE)}


def unit_ends(data: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text ends."""
    codes = np.frombuffer(data, np.uint8)
    space = (codes == 0x20) | (codes - np.uint8(9) < 5)
    ends = np.flatnonzero(space[1:] > space[:-1]) + 1
    return np.append(ends, len(codes)) if len(codes) else ends


def characters(data: bytes) -> int:
    """Code points of a UTF-8 text."""
    return len(data) if data.isascii() else int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


class Framed(NamedTuple):
    """A text in frames; units and chars count up to the end of each frame."""

    units: list[int]
    chars: list[int]
    frames: list[bytes]

    def place(self, unit: int) -> tuple[int, bytes, bytes, int]:
        """(frame, its part before the cut, its part after it, characters before it) for a cut after some units."""
        at = bisect_right(self.units, unit)
        first, chars = (self.units[at - 1], self.chars[at - 1]) if at else (0, 0)
        if unit == first:
            return at, b"", b"", chars
        data = unpack(self.frames[at])
        end = int(unit_ends(data)[unit - first - 1])
        return at, data[:end], data[end:], chars + characters(data[:end])


def framed(text: str | None) -> tuple[Framed, bool]:
    """The text's frames, and whether it contains a marker. NULL counts as empty."""
    data = (text or "").encode()
    ends = unit_ends(data)
    last = np.flatnonzero(np.diff(ends // FRAME_BYTES, append=-1)) if len(ends) else ends
    parts = [data[a:b] for a, b in zip([0, *ends[last]], ends[last])]
    chars = np.cumsum([characters(p) for p in parts]).tolist() if parts else []
    return Framed((last + 1).tolist(), chars, [pack(p) for p in parts]), any(m in data for m in MARKERS)


def arranged(text: Framed, marked: bool, draw: str) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """(units, form, characters of prefix and middle, output frames) of a text.

    ``draw`` has 32 hex digits of chance: two cuts, whether to rearrange, and how.
    """
    n = text.units[-1] if text.units else 0
    cuts, plain, order = [int(draw[i:i + 8], 16) for i in (0, 8)], int(draw[16:24], 16), int(draw[24:32], 16)
    if not n or marked or plain % 100 >= FIM_PERCENT:
        return n, "plain", None, None, text.frames
    low, high = (text.place(unit) for unit in sorted(cut % (n + 1) for cut in cuts))

    def between(start: tuple, end: tuple) -> list[bytes]:
        if start[0] == end[0]:
            # Both cuts lie in one frame, the first of them at its start if it has no parts.
            return [pack(part)] if (part := end[1][len(start[1]):]) else []
        opened = bool(start[1])
        return [*([pack(start[2])] if start[2] else []), *text.frames[start[0] + opened:end[0]],
                *([pack(end[1])] if end[1] else [])]

    prefix = between((0, b"", b"", 0), low)
    middle, suffix = between(low, high), between(high, (len(text.frames), b"", b"", 0))
    form = "spm" if order % 100 < SPM_PERCENT else "psm"
    first, second = (SUFFIX, suffix), (PREFIX, prefix)
    if form == "psm":
        first, second = second, first
    output = [MARKERS[first[0]], *first[1], MARKERS[second[0]], *second[1], MARKERS[MIDDLE], *middle]
    return n, form, low[3], high[3] - low[3], output


def original(output: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The frames of the text that an output was made from, in its own order."""
    if form == "plain":
        yield from output
        return
    parts: dict[bytes, list[bytes]] = {PREFIX: [], MIDDLE: [], SUFFIX: []}
    for frame in output:
        # Texts with a marker are left plain, so a frame that reads like one is one.
        if (data := unpack(frame)) in parts:
            part = parts[data]
        else:
            part.append(frame)
    for frames in parts.values():
        yield from frames


def joined(frames: Iterable[bytes]) -> str:
    """The frames' text."""
    return b"".join(map(unpack, frames)).decode()


def digest(frames: Iterable[bytes]) -> str:
    """SHA-256 of the frames' text, one frame in memory at a time."""
    total = hashlib.sha256()
    for frame in frames:
        total.update(unpack(frame))
    return total.hexdigest()


def text_frames(text: Column) -> Column:
    """The text's frames as they are stored."""
    @F.pandas_udf(FRAMES)
    def frames(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*own, marked) for own, marked in map(framed, texts)],
                            columns=["units", "chars", "frames", "marked"])

    return frames(text)


def arranged_frames(stored: Column, draw: Column) -> Column:
    """struct(n, form, prefix_chars, middle_chars, output) of a stored text."""
    @F.pandas_udf(ARRANGED)
    def made(texts: pd.DataFrame, draws: pd.Series) -> pd.DataFrame:
        rows = zip(texts["units"], texts["chars"], texts["frames"], texts["marked"], draws)
        out = pd.DataFrame([arranged(Framed(list(u), list(c), list(f)), marked, draw) for u, c, f, marked, draw in rows],
                           columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return made(stored, draw)


def output_digests(output: Column, form: Column) -> Column:
    """struct(output_sha256, restored_sha256): of an output and of the text rebuilt from it."""
    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def digests(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(digest(frames), digest(original(frames, own))) for frames, own in zip(outputs, forms)],
                            columns=["output_sha256", "restored_sha256"])

    return digests(output, form)


def frame_text(frames: Column) -> Column:
    """The text of frames in their order."""
    @F.pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        return pd.Series(list(map(joined, arrays)), dtype=object)

    return text(frames)


def write_frames(docs: DataFrame, path: str) -> None:
    """Store all documents as (doc_id, stored), their texts in frames."""
    docs.select("doc_id", text_frames(F.col("text")).alias("stored")).write.option("compression", "none").parquet(path)


def fill_in_middle(stored: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output (frames) of stored documents.

    Half of the texts become suffix, prefix, middle (``spm``) or prefix,
    suffix, middle (``psm``), each behind its marker; the others stay plain, as
    do empty texts and those that contain a marker. The seed and doc_id decide,
    so equal ids are cut by the same chances; a NULL id counts as empty.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return stored.select("doc_id", arranged_frames(F.col("stored"), draw).alias("made")).select("doc_id", "made.*")


def fill_in_middle_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forms, cuts and digests of all documents, with a digest of the text rebuilt from each output."""
    path = new_run_dir(spark, "framed-texts")
    write_frames(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
    made = fill_in_middle(spark.read.parquet(path))
    return (made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        output_digests(F.col("output"), F.col("form")).alias("digests"))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "digests.*"))
