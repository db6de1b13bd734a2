"""Ranked word search with a K2-treap over the grid of terms and documents.

Every document is scored for every item by the terms they share. A block of
documents forms a grid with a row for each term asked for and a column for each
document. The grid is a quadtree that keeps only cells with an entry, each as
four bits for its children, and stores the largest impact of every cell. A
search follows the rows of an item's terms down the tree together: the weighted
maxima of their cells bound the score of a range of documents, and the ranges
with the highest bounds are halved first, until no bound reaches the last
document kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmap.llm.byte_tokens import TERM_BYTES, hashed_tokens, in_parts
from ballotmap.llm.tables import read

KEPT = 50
#: Documents in one grid, and ranges halved at a time.
BLOCK_DOCS, STEP = 8192, 256
#: Items are searched in passes over the documents, with about this much item text in each.
PASS_BYTES = 8_000_000
_BITS = np.array([[bin(mask & ((1 << n) - 1)).count("1") for n in range(4)] for mask in range(16)], "i8")


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2**32, moved to every second place."""
    n = numbers.astype("u8")
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        n = (n | (n << np.uint64(shift))) & np.uint64(mask)
    return n


class K2Treap:
    """Quadtree over (row, column) points that keeps the largest value of every cell.

    Nodes of all levels lie in one list, the root first. A node has a mask of
    its children and the place of the first one; the others follow it.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.depth = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(codes)
        codes, largest = codes[order], values[order]
        levels = [(np.zeros(len(codes), "u1"), np.zeros(len(codes), "i8"), largest)]
        for _ in range(self.depth):
            starts = np.flatnonzero(np.append(True, codes[1:] >> np.uint64(2) != codes[:-1] >> np.uint64(2)))
            masks = np.bitwise_or.reduceat(np.left_shift(1, (codes & np.uint64(3)).astype("u1")), starts).astype("u1")
            largest = np.maximum.reduceat(largest, starts)
            levels.append((masks, starts, largest))
            codes = codes[starts] >> np.uint64(2)
        levels.reverse()
        ends = np.cumsum([len(masks) for masks, _, _ in levels])
        self.masks = np.concatenate([masks for masks, _, _ in levels])
        self.first = np.concatenate([first + end for (_, first, _), end in zip(levels, ends)])
        self.largest = np.concatenate([largest for _, _, largest in levels])

    def children(self, nodes: np.ndarray, quadrants: np.ndarray) -> np.ndarray:
        """The child of each node in its quadrant (row half, then column half), or -1."""
        masks = self.masks[nodes]
        found = (nodes >= 0) & ((masks >> quadrants) & 1 > 0)
        return np.where(found, self.first[nodes] + _BITS[masks, quadrants], -1)

    def best(self, rows: np.ndarray, weights: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores among which the ``count`` best of at least ``least`` are, equal ones included.

        A column's score is the weighted sum of its values in ``rows``.
        """
        inside = rows >> self.depth == 0
        rows, weights = rows[inside], weights[inside]
        nodes, depths, columns = np.zeros((1, len(rows)), "i8"), np.zeros(1, "i8"), np.zeros(1, "i8")
        bounds = np.array([(weights * self.largest[0]).sum()])
        found, scores = np.zeros(0, "i8"), np.zeros(0, "i8")
        while len(bounds):
            if len(bounds) > STEP:
                order = np.argpartition(-bounds, STEP)
                now, later = order[:STEP], order[STEP:]
            else:
                now, later = np.arange(len(bounds)), np.zeros(0, "i8")
            depth = depths[now] + 1
            halves = (rows >> (self.depth - depth)[:, None] & 1) * 2
            below = np.concatenate([self.children(nodes[now], halves), self.children(nodes[now], halves + 1)])
            bound = np.where(below >= 0, self.largest[below] * weights, 0).sum(1)
            depth, column = np.tile(depth, 2), np.concatenate([columns[now] * 2, columns[now] * 2 + 1])
            leaf = depth == self.depth
            some = leaf & (bound >= least)
            if some.any():
                found, scores = np.append(found, column[some]), np.append(scores, bound[some])
                if len(scores) >= count:
                    least = max(least, int(np.partition(scores, len(scores) - count)[-count]))
            old, new = later[bounds[later] >= least], ~leaf & (bound >= least)
            nodes, depths = np.concatenate([nodes[old], below[new]]), np.append(depths[old], depth[new])
            columns, bounds = np.append(columns[old], column[new]), np.append(bounds[old], bound[new])
        return found[scores >= least], scores[scores >= least]


def _known_terms(part: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and frequency for each of ``terms`` in each text of ``part``, and all texts' numbers of terms."""
    hashes, lengths = hashed_tokens(part["text"], TERM_BYTES)
    place = np.searchsorted(terms, hashes)
    known = terms[np.minimum(place, len(terms) - 1)] == hashes
    doc = np.repeat(np.arange(len(lengths)), lengths)[known]
    pairs, times = np.unique(doc * len(terms) + place[known], return_counts=True)
    return pairs % len(terms), pairs // len(terms), times, lengths


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Documents holding each term, documents with any term, and terms in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, "i8")
        for part in in_parts(batches):
            term, _, _, lengths = _known_terms(part, terms)
            totals += np.append(np.bincount(term, minlength=len(terms)), [np.count_nonzero(lengths), lengths.sum()])
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["term", "total"])

    totals = np.zeros(len(terms) + 2, "i8")
    for term, total in docs.select("text").mapInArrow(count, "term long, total long").groupBy("term").agg(F.sum("total")).collect():
        totals[term] = total
    return totals[:-2], int(totals[-2]), int(totals[-1])


def _search_pass(docs: DataFrame, items: dict[int | None, np.ndarray], kept: int) -> DataFrame:
    """The best documents of each task for each item, given by its terms."""
    terms = np.unique(np.concatenate(list(items.values())))
    held, n_docs, n_terms = _statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], "i8")
    # terms found in many documents share the first rows, so that cells are either full or empty
    row_of = np.argsort(np.argsort(-held, kind="stable"))
    asked = {item: np.searchsorted(terms, own) for item, own in items.items()}
    asked = {item: (row_of[own], weights[own]) for item, own in asked.items() if len(own)}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        parts, size = [], 0
        for part in in_parts(batches):
            for at in range(0, part.num_rows, BLOCK_DOCS):
                piece = part.slice(at, BLOCK_DOCS)
                if size + piece.num_rows > BLOCK_DOCS:
                    yield tuple(map(np.concatenate, zip(*parts)))
                    parts, size = [], 0
                term, doc, times, lengths = _known_terms(piece, terms)
                parts.append((row_of[term], doc + size, times, lengths, piece["doc_id"].to_numpy(zero_copy_only=False)))
                size += piece.num_rows
        if parts:
            yield tuple(map(np.concatenate, zip(*parts)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, "i8"), np.zeros(0, "i8")) for item in asked}
        for row, doc, times, lengths, ids in blocks(batches):
            if not len(row):
                continue
            # texts of similar length lie side by side, which keeps the bounds of ranges close
            column_of = np.argsort(np.argsort(lengths, kind="stable"))
            ids = ids[np.argsort(lengths, kind="stable")]
            weight = 50 + 50 * lengths * n_docs // n_terms
            grid = K2Treap(row, column_of[doc], 1_000_000_000 * times // (1000 * times + 20 * weight[doc]))
            for item, (rows, by_term) in asked.items():
                known, scores = best[item]
                least = int(scores[-1]) if len(scores) == kept else 1
                columns, new = grid.best(rows, by_term, kept, least)
                if len(columns):
                    known, scores = np.append(known, ids[columns]), np.append(scores, new)
                    order = np.lexsort((known, -scores))[:kept]
                    best[item] = known[order], scores[order]
        for item, (known, scores) in best.items():
            if len(known):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(known), pa.int64()), pa.array(known.astype("i8")), pa.array(scores)], ["item_id", "doc_id", "score"]
                )

    return docs.filter("doc_id is not null").mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, kept: int = KEPT) -> DataFrame:
    """The ``kept`` best documents of each item: item_id, rank, doc_id and score.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. Terms are compared by 64-bit hashes, with A-Z lower-cased. Null
    texts have no terms. Rows of ``items`` with one item_id are one item with the
    terms of all; null is such an id too. Documents without a doc_id count in the
    corpus statistics but can't be listed; repeated documents are listed each.
    Items are few against documents: they pass the driver in bounded parts, and
    each part costs two passes over the documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for n in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).collect()
        own: dict[int | None, list[np.ndarray]] = {}
        for item_id, text in rows:
            own.setdefault(item_id, []).append(hashed_tokens(pa.array([text], pa.string()), TERM_BYTES)[0])
        terms = {item: np.unique(np.concatenate(hashes)) for item, hashes in own.items()}
        if any(map(len, terms.values())):
            found = found.unionByName(_search_pass(docs, terms, kept))
    order = [F.desc("score"), F.asc("doc_id")]
    # first within groups of documents, so that no task sorts what all tasks found for an item
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= kept)
    return found.select("item_id", "rank", "doc_id", "score")


def search_benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
