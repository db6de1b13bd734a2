"""Compare the rows of candidate groups in blocks of bounded size.

A group may hold a third of all rows, so it is dealt into blocks and each pair
of blocks is compared by a task of its own. Tasks return a count and a tree of
links for each row, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of consecutive rows with equal ``keys``, also where a group spans several frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        columns = [frame[k].to_numpy() for k in keys]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        bounds = [0, *changes.tolist(), len(frame)]
        if held and any(held[-1][k].iloc[-1] != frame[k].iloc[0] for k in keys):
            yield pd.concat(held)
            held = []
        for start, end in zip(bounds, bounds[1:]):
            if start:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(frame.iloc[start:end])
    if held:
        yield pd.concat(held)


def _smallest_linked(links: np.ndarray) -> np.ndarray:
    """For each row the first row of its component in a symmetric link matrix."""
    first = np.arange(len(links))
    while True:
        lower = np.minimum(first, np.where(links, first, len(links)).min(1))
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def count_links(
    members: DataFrame, keys: list[str], blocks: str, compare: Callable[[pd.DataFrame], np.ndarray | None]
) -> DataFrame:
    """Links found among the members of each group.

    ``members`` has node, copies, the group's ``keys``, a column ``blocks`` with
    the number of blocks its group is dealt into, and what ``compare`` reads.
    ``compare`` returns which rows of a frame are linked, as a symmetric matrix
    (None: no link). Returns node, n_links (the linked rows' copies) and top, a
    linked node that is the smallest known; a node may have several rows.
    """
    own = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1), lambda other: F.struct(
        F.least(other, F.col("_own")).alias("a"), F.greatest(other, F.col("_own")).alias("b")
    ))
    dealt = members.withColumn("_own", own).withColumn("_pair", F.explode(meets)).withColumns({"_a": F.col("_pair.a"), "_b": F.col("_pair.b")})
    order = [*keys, "_a", "_b"]

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[pd.DataFrame] = []
        for group in whole_groups(frames, order):
            if len(group) > 1:
                group = group.drop_duplicates("node").sort_values("node")
                links = compare(group)
                if links is None:
                    continue
                np.fill_diagonal(links, False)
                if group["_a"].iloc[0] != group["_b"].iloc[0]:
                    links &= group["_own"].to_numpy()[:, None] != group["_own"].to_numpy()
                linked = links.any(1)
                if linked.any():
                    nodes = group["node"].to_numpy()
                    found.append(pd.DataFrame({
                        "node": nodes, "n_links": links @ group["copies"].to_numpy("i8"), "top": nodes[_smallest_linked(links)],
                    })[linked])
            if len(found) >= 500:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)

    return (
        dealt.drop("_pair", blocks).repartition(*order).sortWithinPartitions(*order)
        .mapInPandas(check, "node long, n_links long, top long")
    )
