"""Pack tokenised documents into training sequences by best-fit decreasing.

Every document becomes the ids of its text followed by an end id. Full
windows are cut from long documents first; what remains of each document is
placed, longest first, into the open window it fills most tightly. A segment
tree over remaining capacities finds that window in logarithmic time.

Each Spark partition packs its own documents, so nothing is shuffled and a
recomputed task gives the same sequences again. Memory holds four numbers for
each piece of the partition, never its ids.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ballotmap.llm.tables import read

WINDOW = 2048
END_ID = 1
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
_KEPT_WORDS = 600_000
_LONGEST_KEPT = 48


def _byte_of_char() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class WordIds:
    """Token ids of whole texts, remembering the ids of words seen before.

    The vocabulary drops white space and never joins characters across it,
    so a text's ids are those of its space-separated parts in order. Parts in
    Latin letters, which normalisation only lower-cases, are merged straight
    from the vocabulary's ranks; any other part goes through the tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        byte_of, special = _byte_of_char(), self.tokenizer.get_added_tokens_decoder()
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if rank not in special:
                ends = len(token) > 4 and token.endswith("</w>")
                ranks[bytes(byte_of[c] for c in token.removesuffix("</w>" * ends)) + b"\xff" * ends] = rank
        for b in range(256):
            ranks.setdefault(bytes([b]), len(ranks) + 1000)
        merger = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self.merge = merger._core_bpe.encode_single_piece
        self.parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        self.plain = regex.compile(r"[\x21-\x7e\xa1-\xff]*").fullmatch
        self.seen: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if self.plain(word) and "<|" not in word:
            return array("I", [i for part in self.parts(word.lower()) for i in self.merge(part.encode() + b"\xff")]).tobytes()
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        words, seen = text.replace("\n", " ").split(" "), self.seen
        if len(seen) > _KEPT_WORDS:
            seen.clear()
        new = set(words).difference(seen)
        seen.update((word, self._word(word)) for word in new)
        ids = b"".join(map(seen.__getitem__, words))
        for word in new:
            if len(word) > _LONGEST_KEPT:
                del seen[word]
        return ids


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    """One encoder for each Python worker, so that later tasks find the words of earlier ones."""
    return WordIds(tokenizer_file)


class OpenWindows:
    """Open windows by remaining capacity; finds the tightest that still fits a length."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, capacity: int, change: int) -> None:
        at = capacity + self.leaves
        while at:
            self.open[at] += change
            at >>= 1

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) with the least capacity of at least ``length``."""
        at = length + self.leaves
        while not self.open[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        capacity = at - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; pieces are at most ``window`` long."""
    number, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    free, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = free.take(length)
        if found is None:
            found, used = (window, used), used + 1
        number[i], offset[i] = found[1], window - found[0]
        if found[0] > length:
            free.add(found[0] - length, found[1])
    return number, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document: where its ids come from and where they lie.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty
    text is a document of the end id alone. A repeated row is packed as often
    as it occurs, and a null doc_id stays null. ``ids_crc32`` is the checksum
    of the piece's ids as little-endian unsigned 32-bit numbers.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = _word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        doc_ids: list = []
        pieces: list[tuple[int, int, int, int, int]] = []
        for frame in frames:
            for text in frame["text"]:
                ids = words.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    pieces.append((len(doc_ids), start, len(piece) // 4, zlib.crc32(piece), total))
                doc_ids.append(None)
            doc_ids[len(doc_ids) - len(frame) :] = [None if pd.isna(d) else int(d) for d in frame["doc_id"]]
        if not pieces:
            return
        table = np.array(pieces, "i8")
        ids_of = pd.array(doc_ids, dtype="Int64")
        table = table[np.lexsort((table[:, 3], table[:, 1], ids_of.to_numpy("i8", na_value=-1)[table[:, 0]]))]
        number, offset = best_fit_decreasing(table[:, 2], window)
        first = TaskContext.get().partitionId() << 33
        for at in range(0, len(table), 50_000):
            part = table[at : at + 50_000]
            yield pd.DataFrame({
                "doc_id": ids_of[part[:, 0]], "start": part[:, 1], "length": part[:, 2], "ids_crc32": part[:, 3],
                "doc_tokens": part[:, 4], "sequence_id": first + number[at : at + 50_000], "offset": offset[at : at + 50_000],
            })

    return docs.select("doc_id", "text").mapInPandas(pack, PIECE_SCHEMA)


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level vocabulary file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole document table into sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), word_tokenizer())
