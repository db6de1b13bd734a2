"""Rearrange texts so that a model learns to fill in a missing middle.

A text is a list of lines, and two cut ranks chosen by a hash of its id part it
into prefix, middle and suffix. The lines lie in an indexable skip list: each
step of an express lane knows how many lines and how many code points it passes,
so descending from the widest lane finds the place of a rank in the text exactly,
in a number of steps that grows with the logarithm of the number of lines.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ballotmap.llm.byte_tokens import in_parts
from ballotmap.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LINES = re.compile(r"[^\n]*\n|[^\n]+")
#: Steps of one lane that a step of the next wider lane passes.
STRIDE = 8


class SkipList:
    """Units of a text with lanes of ever wider steps; each step carries its units and code points."""

    def __init__(self, widths: list[int]):
        self.lanes = [([1] * len(widths), widths)]
        while len(self.lanes[-1][0]) > STRIDE:
            units, chars = self.lanes[-1]
            cuts = range(0, len(units), STRIDE)
            self.lanes.append(([sum(units[c : c + STRIDE]) for c in cuts], [sum(chars[c : c + STRIDE]) for c in cuts]))

    def __len__(self) -> int:
        return len(self.lanes[0][0])

    def place(self, rank: int) -> int:
        """Code points before the unit of this rank."""
        at = passed = 0
        for units, chars in reversed(self.lanes):
            at *= STRIDE
            while at < len(units) and units[at] <= rank:
                rank, passed, at = rank - units[at], passed + chars[at], at + 1
        return passed


def rearrange(text: str, key: str, rate: int, spm_share: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, code points of prefix and middle, and the rearranged text."""
    lines = SkipList([m.end() - m.start() for m in _LINES.finditer(text)])
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, other, chance, order = (int(digest[n : n + 8], 16) for n in (0, 8, 16, 24))
    if not text or chance % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(lines), "plain", None, None, text
    start, end = (lines.place(rank) for rank in sorted((one % (len(lines) + 1), other % (len(lines) + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < spm_share:
        return len(lines), "spm", start, end - start, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return len(lines), "psm", start, end - start, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(docs: DataFrame, rate: int = 100, spm_share: int = 50, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """``docs`` with n_lines, form, prefix_chars, middle_chars and ``output``, the rearranged text.

    ``rate`` percent of the texts are rearranged, ``spm_share`` percent of these
    with the suffix first (form spm, else psm). Texts that are empty or hold a
    marker stay as they are (form plain, no widths). A null text is empty, and
    null keys count as one key. Rows with equal key and text get equal results.
    Other columns pass through; former columns of the new names are replaced.
    """
    names = ["n_lines", "form", "prefix_chars", "middle_chars", "output"]
    types = [LongType(), StringType(), LongType(), LongType(), StringType()]
    keyed = docs.drop(*names).withColumn("_key", F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))))

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            found = [rearrange(t or "", k, rate, spm_share) for t, k in zip(part["text"].to_pylist(), part["_key"].to_pylist())]
            new = [pa.array(values, t) for values, t in zip(zip(*found), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *names])

    return keyed.mapInArrow(change, StructType([*keyed.schema, *map(StructField, names, types)])).drop("_key")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    parts = lambda *marks: F.lit("(?s)^" + "".join(f"{mark}(.*)" for mark in marks) + "$")
    psm = F.regexp_replace(output, parts(PREFIX, SUFFIX, MIDDLE), F.lit("$1$3$2"))
    spm = F.regexp_replace(output, parts(SUFFIX, PREFIX, MIDDLE), F.lit("$2$3$1"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts and digests of every rearranged document, and of the text restored from it."""
    changed = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return changed.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
