"""Join documents whose word shingles overlap, through banded MinHash signatures.

A text is the set of its five-word shingles. It has several short signatures of
min-hashes, and texts with an equal one meet there. Their length is the longest
with which texts just similar enough are expected to meet with the target
recall. Texts that meet, directly or through
others, form a candidate group; within it all pairs are checked by the exact
Jaccard similarity of their shingles, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.llm.blocks import BLOCK_ROWS, count_links
from ballotmap.llm.tables import read, stored
from ballotmap.operators.graph import component_roots

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
TREES, LONGEST_PREFIX = 20, 16
TARGET_RECALL = 0.995
BLOCK_CHARS = 16_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(similarity: float = LEAST_SIMILARITY, recall: float = TARGET_RECALL) -> int:
    """The longest signature prefix with which pairs of this similarity still meet often enough."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' shingles, text after text and with repeats, and how many each text has.

    Words are separated by white space. A text of fewer than five words has
    one shingle of all its words; one without words has none.
    """
    words = [t.split() for t in texts]
    lengths = np.array([len(w) for w in words], "i8")
    padded = [w + [""] * (SHINGLE_WORDS - len(w)) if 0 < len(w) < SHINGLE_WORDS else w for w in words]
    sizes = np.array([len(w) for w in padded], "i8")
    flat = np.array([x for w in padded for x in w], dtype=object)
    if not len(flat):
        return np.zeros(0, "u8"), lengths
    hashed = pd.util.hash_array(flat, categorize=False)
    joined = np.zeros(len(hashed) - SHINGLE_WORDS + 1, "u8")
    for n in range(SHINGLE_WORDS):
        joined = (joined ^ (joined >> np.uint64(29))) * _MIX + hashed[n : n + len(joined)]
    counts = np.maximum(sizes - SHINGLE_WORDS + 1, 0)
    last = np.cumsum(sizes)
    inside = np.ones(len(hashed), bool)
    for n in range(1, SHINGLE_WORDS):
        inside[(last - n)[sizes > 0]] = False
    return joined[inside[: len(joined)]], counts


def forest_buckets(texts: list[str], prefix: int) -> list[np.ndarray]:
    """For each text the bucket of its signature's prefix in every tree; none for a text without words."""
    hashes, counts = shingles(texts)
    buckets = [np.zeros(0, "i8")] * len(texts)
    some = np.flatnonzero(counts)
    if not len(some):
        return buckets
    starts = np.concatenate([[0], np.cumsum(counts[some])[:-1]])
    low, high = (hashes & np.uint64(0xFFFFFFFF)).astype("u4"), (hashes >> np.uint64(32)).astype("u4")
    rng = np.random.default_rng(5)
    out = np.zeros((len(some), TREES), "u8")
    for tree in range(TREES):
        out[:, tree] = tree
        for a, b in rng.integers(0, 2**31, (prefix, 2), "u4"):
            least = np.minimum.reduceat((low * (2 * a + 1)) ^ (high * (2 * b + 1)), starts)
            out[:, tree] = (out[:, tree] ^ (out[:, tree] >> np.uint64(31))) * _MIX + least
    for n, row in zip(some.tolist(), out.view("i8")):
        buckets[n] = row
    return buckets


def _linked(group: pd.DataFrame) -> np.ndarray | None:
    """Which texts of a group have a Jaccard similarity of at least ``LEAST_SIMILARITY``."""
    hashes, counts = shingles(group["text"].tolist())
    rows = np.repeat(np.arange(len(group)), counts)
    order = np.lexsort((rows, hashes))
    hashes, rows = hashes[order], rows[order]
    once = np.ones(len(hashes), bool)
    once[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[once], rows[once]
    sizes = np.bincount(rows, minlength=len(group)).astype("f4")
    _, column, holders = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = holders[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    rows = rows[shared]
    if not len(rows):
        return None
    both = np.zeros((len(group), len(group)), "f4")
    for at in range(0, int(column.max()) + 1, 4096):
        start, end = np.searchsorted(column, [at, at + 4096])
        held = np.zeros((len(group), min(4096, int(column.max()) + 1 - at)), "f4")
        held[rows[start:end], column[start:end] - at] = 1
        both += held @ held.T
    either = sizes[:, None] + sizes - both
    return both.astype("f8") >= LEAST_SIMILARITY * either - 1e-9


def _distinct_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Digests of all rows, and the distinct texts with the row that stands for each and its buckets."""
    prefix = prefix_length()

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at : at + 256]
                yield part.drop(columns="text").assign(buckets=forest_buckets(part["text"].tolist(), prefix))

    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", F.unhex(F.md5(text)).alias("digest"), F.length(text).alias("length"), F.monotonically_increasing_id().alias("node"), text.alias("text")
    ).mapInPandas(sign, "doc_id long, digest binary, length int, node long, buckets array<long>"), "signatures")
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"), F.count(F.lit(1)).alias("copies"))
    first = first.select(F.col("first.node").alias("node"), "copies")
    return rows, stored(rows.join(first, "node"), "texts")


def _linked_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links and component root of the distinct texts that are linked: node, n_links, root."""
    listed = texts.select("node", F.explode("buckets").alias("bucket"))
    tops = listed.groupBy("bucket").agg(F.min("node").alias("top"), F.max("node").alias("end")).filter("top < end").drop("end")
    meets = listed.join(tops, "bucket").select(F.col("node").alias("src"), F.col("top").alias("dst"))
    near = component_roots(meets)
    near = stored(near.unionByName(near.select(F.col("root").alias("node"), "root").distinct()), "candidates")
    members = near.join(texts.drop("buckets"), "node")
    sizes = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.ceil(F.sum("length") / BLOCK_CHARS)
    ).alias("blocks"))
    members = members.join(sizes, "root").select("node", "copies", "root", "blocks", F.col("doc_id").alias("_id"), "digest")
    keyed = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("_digest")).filter("text is not null")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    groups = keyed.join(members, same).select("node", "copies", "root", "blocks", "text")
    found = stored(count_links(groups, ["root"], "blocks", _linked), "links")
    roots = component_roots(found.select(F.col("node").alias("src"), F.col("top").alias("dst")))
    return found.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(roots, "node", "left").select(
        "node", "n_links", F.coalesce("root", "node").alias("root")
    )


def join_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    A document links to all others with an equal text or with a Jaccard
    similarity of at least ``LEAST_SIMILARITY``. Its class holds everything
    reachable by links and is named by the smallest doc_id in it. Needs doc_id
    and text; other columns are ignored. A null text is empty, and texts
    without words link only to equal ones. A null doc_id never names a class
    that has another; repeated rows are copies of each other.
    """
    rows, texts = _distinct_texts(docs)
    known = stored(texts.join(_linked_texts(docs, texts), "node", "left").select(
        "digest", "doc_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")
    ), "classes")
    names = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rows.select("doc_id", "digest").join(known.join(names, "root").select("digest", "class_id", "n_links"), "digest").select(
        "doc_id", "class_id", "n_links"
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of similar ones, with its own columns: that with the smallest doc_id."""
    _, texts = _distinct_texts(docs)
    linked = _linked_texts(docs, texts).select("node", "root")
    classes = texts.join(linked, "node", "left").groupBy(F.coalesce("root", "node")).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    )
    chosen = stored(classes.select(F.col("first.doc_id").alias("_id"), F.col("first.digest").alias("_text_digest")), "chosen")
    keyed = docs.withColumn("_digest", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_text_digest"))
    return keyed.join(chosen, same).dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)


def join_similar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar documents and number of links for every document."""
    return join_similar(read(spark, folder, "documents").select("doc_id", "text"))
