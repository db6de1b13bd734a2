"""Group near-equal embeddings by spherical-cap filters.

Filter directions are all combinations of two short random codes, one for each
half of a rotated vector. A vector is listed under every direction it points
to closely enough, which the code finds from its halves without trying all
combinations. How many directions that takes is fitted to the size of the code,
so that vectors just near enough share one with the target recall. Only vectors
listed together are compared, by exact cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.llm.blocks import BLOCK_ROWS, count_links
from ballotmap.llm.tables import read, stored
from ballotmap.operators.graph import component_roots

LEAST_COSINE = 0.98
#: Share of pairs at ``LEAST_COSINE`` that must share a direction, and the made-up pairs it is fitted on.
TARGET_RECALL, FITTED_PAIRS = 0.999, 8000
#: Least expected number of directions a vector is listed under, and the bounds of the fewest.
EXPECTED_CAPS, FEWEST_CAPS, MOST_CAPS = 16, 6, 64
#: Vectors of one label that a direction should list on average.
CAP_ROWS = 48


def code_words(largest: int) -> int:
    """Code words for each half when the largest label has so many vectors."""
    return int(np.ceil(np.sqrt(max(256, largest * EXPECTED_CAPS / CAP_ROWS))))


@lru_cache(maxsize=8)
def _code(dimensions: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the unit code words for both halves."""
    rng = np.random.default_rng([dimensions, words])
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    halves = [rng.normal(size=(words, size)) for size in (dimensions // 2, dimensions - dimensions // 2)]
    return rotation, *(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves)


def pairs_at(cosine: float, pairs: int, dimensions: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of unit vectors with this cosine (equal ones in one dimension)."""
    first, apart = np.random.default_rng(seed).normal(size=(2, pairs, dimensions))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    apart -= (apart * first).sum(1, keepdims=True) * first
    apart /= np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-12)
    second = cosine * first + np.sqrt(1 - cosine**2) * apart
    return first, second / np.linalg.norm(second, axis=1, keepdims=True)


def recall(first: np.ndarray, second: np.ndarray, words: int, fewest: int) -> float:
    """The share of pairs that are listed under a common direction."""
    found = 0
    for at in range(0, len(first), 500):
        both = zip(caps_of(first[at : at + 500], words, fewest), caps_of(second[at : at + 500], words, fewest))
        found += sum(not set(a.tolist()).isdisjoint(b.tolist()) for a, b in both)
    return found / len(first)


@lru_cache(maxsize=256)
def fewest_caps(dimensions: int, words: int) -> int:
    """The fewest directions to list each vector under for the target recall.

    0 if even ``MOST_CAPS`` don't reach it, as in very few dimensions.
    """
    pairs, fewest = pairs_at(LEAST_COSINE, FITTED_PAIRS, dimensions, 11), FEWEST_CAPS
    while fewest <= MOST_CAPS:
        if recall(*pairs, words, fewest) >= TARGET_RECALL:
            return fewest
        fewest += fewest // 2
    return 0


def caps_of(vectors: np.ndarray, words: int, fewest: int) -> list[np.ndarray]:
    """The directions close to each unit vector, ``fewest`` at least, as sorted numbers below ``words`` squared.

    With ``fewest`` 0 all vectors are listed under one direction.
    """
    if not fewest:
        return [np.zeros(1, "i8")] * len(vectors)
    dimensions = vectors.shape[1]
    rotation, first, second = _code(dimensions, words)
    turned = vectors @ rotation
    a, b = turned[:, : dimensions // 2] @ first.T, turned[:, dimensions // 2 :] @ second.T
    share = min(0.5, max(EXPECTED_CAPS, fewest) / words**2)
    least = NormalDist().inv_cdf(1 - share) * np.sqrt(2 / dimensions)
    found = []
    for x, y in zip(a, b):
        rows = np.flatnonzero(x >= least - y.max())
        near_x, near_y = np.nonzero(x[rows, None] + y >= least)
        caps = rows[near_x] * words + near_y
        if len(caps) < fewest:
            top_x, top_y = np.argsort(-x)[:fewest], np.argsort(-y)[:fewest]
            best = np.argsort(-(x[top_x, None] + y[top_y]), axis=None, kind="stable")[:fewest]
            caps = top_x[best // len(top_y)] * words + top_y[best % len(top_y)]
        found.append(np.sort(caps))
    return found


def _unit(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack([np.asarray(e, "f8") for e in embeddings])
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _linked(group: pd.DataFrame) -> np.ndarray | None:
    """Pairs with a cosine of at least ``LEAST_COSINE``, except those that a smaller shared direction counts already."""
    vectors = _unit(group["embedding"])
    links = vectors @ vectors.T >= LEAST_COSINE
    if links.sum() == len(links):
        return None
    caps, rows = np.concatenate(group["caps"].to_list()), np.repeat(np.arange(len(group)), group["caps"].str.len())
    smaller = caps < group["cap"].iloc[0]
    numbers, column, count = np.unique(caps[smaller], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    place = np.full(len(numbers), -1)
    place[shared] = np.arange(len(shared))
    column, rows = place[column], rows[smaller]
    for at in range(0, len(shared), 4096):
        inside = (column >= at) & (column < at + 4096)
        listed = np.zeros((len(group), min(4096, len(shared) - at)), "f4")
        listed[rows[inside], column[inside] - at] = 1
        links &= listed @ listed.T == 0
    return links


def group_embeddings(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Needs vec_id, embedding and label; other columns are ignored. Rows with
    equal labels link when their cosine is at least ``LEAST_COSINE``; a null
    label, and a vector that is null, empty, zero or has a null or non-finite
    part, links with nothing. Equal vectors are compared once and count as
    many links as there are. Vectors of different lengths never link. A null
    vec_id is never the smallest of a component that has others, and not kept.
    """
    usable = (
        F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = stored(vectors.select(
        "vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"), F.monotonically_increasing_id().alias("row"),
        F.xxhash64("label", "embedding").alias("key_a"), F.xxhash64(F.lit(1), "embedding", "label").alias("key_b"),
    ), "vectors")
    twins = rows.filter("usable").groupBy("key_a", "key_b").agg(
        F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")
    )
    largest = rows.filter("usable").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    words = code_words(largest)
    lengths = rows.filter("usable").select(F.size("embedding")).distinct().collect()
    fewest = {n: fewest_caps(n, words) for n, in lengths}

    def list_caps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby(frame["embedding"].str.len()):
                yield part.assign(caps=caps_of(_unit(part["embedding"]), words, fewest[length]))

    nodes = stored(rows.join(twins.select(F.col("node").alias("row"), "node", "copies"), "row").select(
        "node", "copies", "label", F.size("embedding").alias("dimensions"), "embedding"
    ).mapInPandas(list_caps, "node long, copies long, label long, dimensions int, embedding array<double>, caps array<long>"), "caps")
    listed = nodes.withColumn("cap", F.explode("caps"))
    keys = ["label", "dimensions", "cap"]
    sizes = listed.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    found = stored(count_links(listed.join(sizes, keys), keys, "blocks", _linked), "links")
    roots = component_roots(found.select(F.col("node").alias("src"), F.col("top").alias("dst")))
    linked = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = stored(
        twins.join(linked, "node", "left").join(roots, "node", "left")
        .select("key_a", "key_b", "copies", "least_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "node").alias("root")),
        "components",
    )
    ids = known.groupBy("root").agg(F.min("least_id").alias("component_id"))
    known = known.join(ids, "root").select("key_a", "key_b", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["key_a", "key_b", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def group_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector in the embeddings table."""
    return group_embeddings(read(spark, folder, "embeddings"))
