"""Sample SentencePiece segmentations reproducibly and decode them without loss.

All ways to spell a word in pieces form a lattice. A forward pass sums the
weight of the ways to reach each place; walking back from the end, each piece is
then drawn in proportion to the weight it carries. Draws depend only on a seed,
the row's key and the place in the text, so any rerun gives the same pieces. No
piece crosses from a word into the next space, so words have lattices of their own;
each different word is filtered once and all draws of a batch are made together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from ballotmap.llm.tables import read

#: Exponent of the piece weights: larger values favour common pieces more.
SHARPNESS = 1.0
_SPACE = "▁"
_UNIT = re.compile(r" *[^ \n]+| +|\n")
_KEPT_PLACES = 8_000_000
#: Characters or pieces handled at once, but for a longer single row.
BATCH_SIZE = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Column:
    """A growing array; its zeros take no memory before they are written."""

    def __init__(self, kind: str):
        self.data, self.size = np.zeros(1 << 24, kind), 0

    def append(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.data):
            self.data = np.concatenate([self.data[: self.size], np.zeros(2 * end - self.size, self.data.dtype)])
        self.data[self.size : end] = values
        self.size = end


class PieceLattice:
    """Lattices of all words seen, as one table of weighted steps from each place back to earlier ones."""

    def __init__(self, model_file: str, sharpness: float = SHARPNESS):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes_of, self.byte_id = [b""] * size, np.zeros(256, "i8")
        self.weights = -sharpness * np.log(np.arange(size) + 1.0)
        hashes: dict[int, list[tuple[int, int]]] = {}
        for i in range(size):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.bytes_of[i], self.byte_id[value] = bytes([value]), i
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.bytes_of[i] = model.id_to_piece(i).replace(_SPACE, " ").encode()
                whole = 0
                for byte in self.bytes_of[i]:
                    whole = (whole * _BASE + byte + 1) % 2**64
                hashes.setdefault(len(self.bytes_of[i]), []).append((whole, i))
        #: For each length in bytes the hashes of its pieces in order, their ids, and which leading bits occur.
        self.known = {}
        for length, pairs in hashes.items():
            known, ids = np.array([h for h, _ in sorted(pairs)], "u8"), np.array([i for _, i in sorted(pairs)], "i4")
            likely = np.zeros(1 << 18, bool)
            likely[known >> np.uint64(46)] = True
            self.known[length] = known, ids, likely
        self.weights[self.byte_id] = self.weights[-1]
        self.spelling = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.piece_sizes = np.array([len(b) for b in self.bytes_of])
        self.piece_starts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.clear()

    def clear(self) -> None:
        self.end_of: dict[str, int] = {}
        #: For each place its first step; for each step the share of this and earlier steps, its piece and the place before.
        self.first, self.shares = _Column("i4"), _Column("f4")
        self.pieces, self.backs = _Column("i4"), _Column("i4")

    def _ending(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The piece of each length that ends at each byte, or -1; ``data`` is bytes by words."""
        width = min(max(self.known), len(data))
        hashes, power = data.astype("u8") + np.uint64(1), 1
        window, pieces = np.zeros(data.shape, "u8"), np.full((*data.shape, width + 1), -1, "i4")
        for length in range(1, width + 1):
            window[length - 1 :] += hashes[: len(data) - length + 1] * np.uint64(power)
            power = power * _BASE % 2**64
            if length in self.known:
                known, ids, likely = self.known[length]
                place = np.flatnonzero(likely[window[length - 1 :] >> np.uint64(46)]) + (length - 1) * data.shape[1]
                found = window.ravel()[place]
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                pieces.ravel()[place * (width + 1) + width - length] = np.where(known[at] == found, ids[at], -1)
        lead = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
        for length in range(1, 5):
            at, word = np.nonzero(lead == length)
            if length <= width:
                alone = pieces[np.minimum(at + length, len(data)) - 1, word, width - length] < 0
                at, word = at[alone], word[alone]
            for n in range(length):
                inside = at + n < len(data)
                pieces[at[inside] + n, word[inside], width - 1] = self.byte_id[data[at[inside] + n, word[inside]]]
        pieces[np.arange(len(data))[:, None] >= lengths] = -1
        return pieces

    def add(self, units: list[str]) -> None:
        """Filter new words forward, those of similar length together, and append their steps to the table."""
        encoded = [unit.encode("utf-8", "replace") for unit in units]
        lengths, whole = np.fromiter(map(len, encoded), "i8", len(units)), np.frombuffer(b"".join(encoded), np.uint8)
        starts, ends = np.cumsum(lengths) - lengths, np.zeros(len(units), "i8")
        alike = np.maximum(3, np.ceil(np.log2(lengths)))
        for size in np.unique(alike):
            chosen = np.flatnonzero(alike == size)
            at = np.arange(lengths[chosen].max())[:, None]
            data = whole[np.minimum(starts[chosen] + at, len(whole) - 1)] * (at < lengths[chosen])
            ends[chosen] = self._filter(data, lengths[chosen])
        self.end_of.update(zip(units, ends.tolist()))

    def _filter(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The last place of each word in the table; ``data`` is bytes by words."""
        longest, count = data.shape
        pieces = self._ending(data, lengths)
        width = pieces.shape[2] - 1
        step = np.flatnonzero(pieces >= 0)
        piece = pieces.ravel()[step]
        place, column = np.divmod(step, width + 1)
        back = place - (width - column) * count
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        levels = np.searchsorted(place[starts], np.arange(longest + 1) * count)
        reached, share = np.full((longest + 1) * count, -np.inf), self.weights[piece]
        reached[-count:] = 0.0
        for low, high in zip(levels, levels[1:]):
            if low < high:
                first, last = starts[low], starts[high] if high < len(starts) else len(place)
                ways = share[first:last] + reached[back[first:last]]
                reached[place[starts[low:high]]] = np.logaddexp.reduceat(ways, starts[low:high] - first)
                share[first:last] = np.exp(ways - reached[place[first:last]])
        sizes = np.diff(np.append(starts, len(place)))
        later = starts[sizes > 1] + 1
        left = sizes[sizes > 1] - 1
        while len(later):
            share[later] += share[later - 1]
            later, left = later[left > 1] + 1, left[left > 1] - 1
        share[starts + sizes - 1] = 2.0
        begin, step = self.first.size, self.shares.size
        first = np.zeros(longest * count, "i4")
        first[place[starts]] = starts + step
        self.first.append(first)
        self.shares.append(share)
        self.pieces.append(piece)
        self.backs.append(np.where(back < 0, -1, back + begin))
        return begin + (lengths - 1) * count + np.arange(count)

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text, drawn by its key."""
        if self.first.size > _KEPT_PLACES:
            self.clear()
        units = [_UNIT.findall(" " + text) for text in texts]
        counts = np.array([len(u) for u in units], "i8")
        units = [unit for words in units for unit in words]
        if new := set(units).difference(self.end_of):
            self.add(list(new))
        ends = list(map(self.end_of.__getitem__, units))
        at, owner = np.array(ends, "i8"), np.repeat(np.arange(len(texts)), counts)
        first = np.cumsum(counts) - counts
        seed = _mix(keys.astype("u8")[owner] + _mix((np.arange(len(at)) - first[owner]).astype("u8")))
        active, drawn, shares = np.arange(len(at)), [], self.shares.data
        while len(active):
            seed = _mix(seed + np.uint64(0x9E3779B97F4A7C15))
            share = ((seed >> np.uint64(40)).astype("f4") + np.float32(0.5)) * np.float32(2.0**-24)
            step = self.first.data[at]
            late = np.flatnonzero(share >= shares[step])
            while len(late):
                step[late] += 1
                late = late[share[late] >= shares[step[late]]]
            drawn.append((active, self.pieces.data[step]))
            at = self.backs.data[step]
            going = at >= 0
            at, active, seed = at[going], active[going], seed[going]
        length = np.zeros(len(owner), "i8")
        for active, _ in drawn:
            length[active] += 1
        last, ids = np.cumsum(length), np.zeros(int(length.sum()), "i4")
        for n, (active, piece) in enumerate(drawn):
            ids[last[active] - 1 - n] = piece
        return np.split(ids, last[np.cumsum(counts) - 1][:-1]) if len(texts) else []

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts whose pieces these are; ``counts`` has the number of pieces of each text."""
        sizes = self.piece_sizes[ids]
        ends = np.cumsum(sizes)
        source = np.repeat(self.piece_starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        spelled = self.spelling[source].tobytes()
        bounds = np.append(0, ends)[np.append(0, np.cumsum(counts))].tolist()
        return [spelled[start + 1 : end].decode("utf-8", "replace") for start, end in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _lattice(model_file: str) -> PieceLattice:
    """One lattice table for each Python worker, so that later tasks find the words of earlier ones."""
    return PieceLattice(model_file)


def _short(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows in batches small enough that their pieces take little memory."""
    measure = pc.binary_length if column == "text" else pc.list_value_length
    for batch in batches:
        sizes = pc.fill_null(measure(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype="i8") // BATCH_SIZE)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if start < end:
                yield batch.slice(start, end - start)


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _encode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    lattice = _lattice(model_file)
    for part in _short(batches, "text"):
        texts, keys = part.column("text").to_pylist(), part.column("_key").to_numpy().view("u8")
        found = lattice.sample([t or "" for t in texts], keys)
        ends = np.cumsum([0, *map(len, found)], dtype="i4")
        yield _with(part, "pieces", pa.ListArray.from_arrays(ends, np.concatenate(found)))


def _decode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    lattice = _lattice(model_file)
    for part in _short(batches, "pieces"):
        pieces = part.column("pieces")
        counts = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
        texts = lattice.decode(pieces.flatten().to_numpy(zero_copy_only=False), counts)
        yield _with(part, "decoded", pa.array(texts, pa.string()))


def _keyed(docs: DataFrame, key: str, seed: int) -> DataFrame:
    return docs.withColumn("_key", F.xxhash64(F.lit(seed), F.col(key)))


def encode_sampled(docs: DataFrame, model_file: str, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with ``pieces``, a sampled segmentation of ``text`` as piece ids.

    Rows with equal text and key get equal pieces; null keys count as one key.
    A null or empty text has only the piece of the leading space that every
    text starts with. Other columns pass through, a former ``pieces`` is replaced.
    """
    keyed = _keyed(docs.drop("pieces"), key, seed)
    schema = StructType([*keyed.schema, StructField("pieces", ArrayType(IntegerType()))])
    return keyed.mapInArrow(lambda batches: _encode(batches, model_file), schema).drop("_key")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text spelled by ``pieces``; null pieces spell an empty text."""
    rows = encoded.drop("decoded")
    schema = StructType([*rows.schema, StructField("decoded", StringType())])
    return rows.mapInArrow(lambda batches: _decode(batches, model_file), schema)


def encode_checked(docs: DataFrame, model_file: str, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The ``key`` of each row, its ``pieces`` as ``encode_sampled`` gives them, and whether they decode to its text.

    Both steps run in one Python worker, which keeps one lattice table and sends no text back.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _decode(_encode(batches, model_file), model_file):
            lossless = pc.equal(part.column("decoded"), pc.fill_null(part.column("text"), ""))
            yield _with(part.select([key, "pieces"]), "lossless", lossless)

    keyed = _keyed(docs.select(key, "text"), key, seed)
    schema = StructType([docs.schema[key], StructField("pieces", ArrayType(IntegerType())), StructField("lossless", BooleanType())])
    return keyed.mapInArrow(check, schema)


def piece_model(folder: str | None = None) -> str:
    """The piece model in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sample_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, checked by decoding it again."""
    checked = encode_checked(read(spark, folder, "documents"), piece_model())
    return checked.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "lossless")
