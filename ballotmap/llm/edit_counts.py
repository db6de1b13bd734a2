"""Keep token counts of documents up to date while their texts are edited.

A document's text is cut into chunks of some fifty pre-tokens. The counts of
characters and tokens of all chunks are the leaves of a segment tree, whose root
holds the document's total. An edit finds its chunks from the root, encodes them
again together with the text that could merge with them, and corrects the sums
above. The rest of the text is never encoded again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 250
#: From a letter or digit of any script to white space, ASCII punctuation or East Asian punctuation: every pre-token ends there,
#: whatever surrounds it.
_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[\x00-/:-@\[-`{-~\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f])")
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE_TYPE = "struct<chars:array<int>,tokens:array<int>>"


@lru_cache(maxsize=1)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def cut(text: str) -> list[str]:
    """Chunks of at least ``CHUNK_CHARS`` characters (but for the last), each ending where a pre-token ends."""
    chunks, at = [], 0
    while found := _BOUNDARY.search(text, at + CHUNK_CHARS):
        chunks.append(text[at : found.start()])
        at = found.start()
    return [*chunks, text[at:]]


class TokenTree:
    """Character and token counts of chunks as a binary tree in an array: node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def over(cls, counts: list[tuple[int, int]]) -> TokenTree:
        leaves = 1 << max(0, len(counts) - 1).bit_length()
        padded = [(0, 0)] * leaves + counts + [(0, 0)] * (leaves - len(counts))
        tree = cls([c for c, _ in padded], [t for _, t in padded])
        for node in range(leaves - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        for counts in (self.chars, self.tokens):
            counts[node] = counts[2 * node] + counts[2 * node + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The chunk that holds a character, and the chunk's first character."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def replace(self, first: int, last: int, counts: list[tuple[int, int]]) -> TokenTree:
        """Put new chunks in the place of those from ``first`` to ``last``; the tree grows if they don't fit."""
        room = last - first + 1
        if len(counts) > room:
            own = list(zip(self.chars, self.tokens))[self.leaves :]
            kept = [c for c in own[last + 1 :] if c[0]]
            return TokenTree.over([c for c in own[:first] if c[0]] + counts + kept)
        changed = set()
        for leaf, (chars, tokens) in enumerate(counts + [(0, 0)] * (room - len(counts)), first + self.leaves):
            self.chars[leaf], self.tokens[leaf] = chars, tokens
            changed.add(leaf // 2)
        while changed and max(changed):
            for node in changed:
                self._sum(node)
            changed = {node // 2 for node in changed if node > 1}
        return self


def count_chunks(text: str, encoding) -> list[tuple[int, int]]:
    return [(len(chunk), len(encoding.encode_ordinary(chunk))) for chunk in cut(text)]


def edit(text: str, tree: TokenTree, start: int, end: int, new: str, encoding) -> tuple[str, TokenTree, int]:
    """Replace ``text[start:end]``; returns text, tree and the number of characters encoded again."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    edited = text[:start] + new + text[end:]
    if not text:
        return edited, TokenTree.over(count_chunks(edited, encoding)), len(edited)
    first, begin = tree.find(max(start - 2, 0))
    last, last_begin = tree.find(min(end, len(text) - 1))
    stop = last_begin + tree.chars[last + tree.leaves] + len(edited) - len(text)
    return edited, tree.replace(first, last, count_chunks(edited[begin:stop], encoding)), stop - begin


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``docs`` with the column ``tree``, the token counts of ``text``; a null text counts as empty, and an older ``tree`` is replaced."""

    @F.pandas_udf(TREE_TYPE)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks_file)
        for texts in batches:
            trees = [TokenTree.over(count_chunks(t or "", encoding)) for t in texts]
            yield pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn("tree", build("text"))


def total_tokens(tree: str) -> Column:
    """The document's token count: the root of its tree (second in the array, or the only leaf)."""
    return F.element_at(F.col(f"{tree}.tokens"), 2)


def apply_edits(counted: DataFrame, ranks_file: str) -> DataFrame:
    """``counted`` with the column ``edited``: the new tree and how many characters were encoded again.

    Besides text and tree it needs ``edits``, an array of (start, end, text)
    that each replace a stretch of the text. They are applied from the last
    start to the first, so positions count in the text before any edit.
    Positions beyond the text are moved to its end, nulls are 0 or empty, and
    a null array holds no edit. Repeated rows are edited each on its own.
    Columns of ``counted`` named ``edited`` are replaced.
    """

    @F.pandas_udf("struct<chars:array<int>,tokens:array<int>,encoded_chars:int>")
    def update(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks_file)
        for texts, trees, edits in batches:
            out = []
            for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edits):
                text, tree, encoded = text or "", TokenTree(list(map(int, chars)), list(map(int, tokens))), 0
                for start, end, new in sorted(((c["start"], c["end"], c["text"]) for c in changes), reverse=True):
                    text, tree, again = edit(text, tree, start, end, new, encoding)
                    encoded += again
                out.append((tree.chars, tree.tokens, encoded))
            yield pd.DataFrame(out, columns=["chars", "tokens", "encoded_chars"])

    known = lambda e: F.struct(
        F.coalesce(e["start"], F.lit(0)).alias("start"), F.coalesce(e["end"], F.lit(0)).alias("end"), F.coalesce(e["text"], F.lit("")).alias("text")
    )
    edits = F.coalesce(F.transform(F.filter("edits", lambda e: e.isNotNull()), known), F.array())
    return counted.withColumn("edited", update(F.col("text"), F.col("tree"), edits))


def rank_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def recount_edited(docs: DataFrame) -> DataFrame:
    """Token counts of every document before and after its ``edits``, and how much text was encoded for the latter."""
    updated = apply_edits(count_tokens(docs, rank_file()), rank_file())
    return updated.select(
        "doc_id", total_tokens("tree").alias("tokens_before"), total_tokens("edited").alias("tokens_after"),
        F.coalesce(F.size("edits"), F.lit(0)).alias("n_edits"), "edited.encoded_chars", F.length("text").alias("text_chars"),
    )
