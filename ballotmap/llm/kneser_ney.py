"""Score texts with an interpolated modified Kneser-Ney model of word pairs.

``fit`` counts the pairs of neighbouring words in Spark and stores the model as
arrays sorted by hash, in files that each cover a range of hashes. Workers map
these files into memory and look up only the words and pairs of the texts at
hand. Neither the counts nor the model ever pass through the driver.

A pair's probability is its discounted count in the context of its first word,
plus what the discounts left over times the probability of its second word
alone. That one depends on how many different words precede it, and is
interpolated with an even share for every word, one unknown word included.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.llm.byte_tokens import WORD_BYTES, hashed_tokens, in_parts, mix
from ballotmap.llm.tables import read, scratch_path

#: Stand-ins for the hashes of a text's start, which is only a context, and its end, which counts as a token.
START, END = np.uint64(0x9A3C51D7E2B0468F), np.uint64(0x51E7C0FFB3D29A64)
#: Tokens counted at a time, and bytes of text whose counts one model file holds.
COUNTED_TOKENS, FILE_TEXT_BYTES = 2_000_000, 1 << 24
#: Fields of the arrays that Spark shuffles and of those stored, which are sorted by the first field.
PAIR = {"first": "u8", "second": "u8", "count": "u4"}
STORED_PAIR = {"pair": "u8", "count": "u4"}
WORD = {"word": "u8", "count": "i8", "following": "i8", "before": "u4", "ones": "u4", "twos": "u4", "more": "u4"}
Table = dict[str, np.ndarray]


@dataclass(frozen=True)
class Model:
    """Where a model's files lie and the few numbers that hold for all of it."""

    folder: str
    bits: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    #: Share of the single words' probability that is dealt out evenly.
    spare: float


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts, each text's end among them, the word before each, and where each text starts."""
    words, counts = hashed_tokens(texts, WORD_BYTES)
    ends = np.cumsum(counts + 1) - 1
    tokens = np.full(len(words) + len(counts), END)
    inside = np.ones(len(tokens), bool)
    inside[ends] = False
    tokens[inside] = words
    starts = ends - counts
    before = np.roll(tokens, 1)
    before[starts] = START
    return tokens, before, starts


def _merged(keys: np.ndarray, sums: Table, kept: Table) -> tuple[np.ndarray, Table]:
    """The distinct ``keys`` in order, with the totals of ``sums`` and one value of ``kept`` for each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, "i8")
    totals = {name: np.add.reduceat(values[order], starts) if len(starts) else values for name, values in sums.items()}
    return keys[starts], {name: values[order[starts]] for name, values in kept.items()} | totals


def _merged_pairs(first: np.ndarray, second: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, Table]:
    return _merged(pair_keys(first, second), {"count": count}, {"first": first, "second": second})


def _dealt(keys: np.ndarray, table: Table, fields: dict[str, str], bits: int) -> pa.RecordBatch:
    """The rows of each slot, a range of the ``keys``, as one binary value, field after field. Slots must be in order."""
    slots, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    columns = [table[name].astype(kind, copy=False) for name, kind in fields.items()]
    packed = [b"".join(c[start:end].tobytes() for c in columns) for start, end in zip(starts, [*starts[1:], len(keys)])]
    return pa.RecordBatch.from_arrays([pa.array(slots.astype("i4")), pa.array(packed, pa.binary())], ["slot", "packed"])


def _fields(packed: np.ndarray, fields: dict[str, str]) -> Table:
    count, at, table = len(packed) // sum(np.dtype(kind).itemsize for kind in fields.values()), 0, {}
    for name, kind in fields.items():
        end = at + count * np.dtype(kind).itemsize
        table[name], at = packed[at:end].view(kind), end
    return table


def _slots(batches: Iterator[pa.RecordBatch], fields: dict[str, str]) -> Iterator[tuple[int, Table]]:
    """Slots in order with all their rows, from batches sorted by slot."""
    slot, held = None, []
    joined = lambda: {name: np.concatenate([table[name] for table in held]) for name in fields}
    for batch in batches:
        for number, packed in zip(batch["slot"].to_pylist(), batch["packed"]):
            if held and number != slot:
                yield slot, joined()
                held = []
            slot = number
            held.append(_fields(np.frombuffer(packed.as_py(), "u1"), fields))
    if held:
        yield slot, joined()


def _write(folder: str, name: str, table: Table, fields: dict[str, str]) -> None:
    """Publish a file by renaming it, so that a repeated task only replaces equal bytes."""
    from pyarrow import fs

    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    attempt = f"{root}/.{name}-{TaskContext.get().taskAttemptId()}"
    with files.open_output_stream(attempt) as sink:
        for field, kind in fields.items():
            sink.write(table[field].astype(kind, copy=False).tobytes())
    files.move(attempt, f"{root}/{name}")


@lru_cache(maxsize=4096)
def _mapped(path: str) -> np.ndarray:
    """A stored file, mapped into memory; one from a remote store is first copied to the worker."""
    from pyarrow import fs

    files, place = fs.FileSystem.from_uri(path)
    if not files.get_file_info(place).size:
        return np.zeros(0, "u1")
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(place, "u1", "r")
    with files.open_input_stream(place) as source, tempfile.TemporaryFile() as copy:
        while chunk := source.read(1 << 24):
            copy.write(chunk)
        copy.flush()
        return np.memmap(copy, "u1", "r")


def _looked_up(model: Model, kind: str, fields: dict[str, str], keys: np.ndarray) -> Table:
    """For each of the sorted ``keys`` its stored row, or zeros."""
    out = {name: np.zeros(len(keys), kind) for name, kind in fields.items()}
    slots = np.searchsorted(keys, np.arange(1 << model.bits, dtype="u8") << np.uint64(64 - model.bits))
    for slot, (start, end) in enumerate(zip(slots.tolist(), [*slots[1:].tolist(), len(keys)])):
        table = _fields(_mapped(f"{model.folder}/{kind}-{slot}"), fields) if start < end else {}
        known = next(iter(table.values()), ())
        if len(known):
            place = np.minimum(np.searchsorted(known, keys[start:end]), len(known) - 1)
            hit = np.flatnonzero(known[place] == keys[start:end])
            for name, values in table.items():
                out[name][start + hit] = values[place[hit]]
    return out


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """What to take off counts of one, two and more, from how many entries have each of the first four counts.

    Corpora too small or too odd for the estimate get one half, one and one and a half.
    """
    if min(ones, twos, threes, fours) <= 0:
        return 0.5, 1.0, 1.5
    share = ones / (ones + 2 * twos)
    found = tuple(n - (n + 1) * share * more / some for n, some, more in ((1, ones, twos), (2, twos, threes), (3, threes, fours)))
    return found if all(0 < d < n for n, d in enumerate(found, 1)) else (0.5, 1.0, 1.5)


def fit(docs: DataFrame) -> Model:
    """Count all texts of ``docs`` and store the model below the shared folder.

    Needs text; other columns are ignored, repeated rows count each, and a null
    text is empty. An empty table gives a model that knows no word.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "word-pairs")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, (size // FILE_TEXT_BYTES).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for part in in_parts(batches):
            held.append(tokens_of(part["text"])[:2])
            tokens += len(held[-1][0])
            if tokens >= COUNTED_TOKENS:
                yield counted_pairs(held)
                held, tokens = [], 0
        if held:
            yield counted_pairs(held)

    def counted_pairs(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        second, first = map(np.concatenate, zip(*held))
        keys, pairs = _merged_pairs(first, second, np.ones(len(first), "u4"))
        # equal first words side by side compress well
        slot = keys >> np.uint64(64 - bits) << np.uint64(64 - bits)
        order = np.argsort(slot | (pairs["first"] >> np.uint64(bits)))
        return _dealt(keys[order], {name: values[order] for name, values in pairs.items()}, PAIR, bits)

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, rows in _slots(batches, PAIR):
            keys, rows = _merged_pairs(**rows)
            times = rows["count"]
            _write(folder, f"pairs-{slot}", {"pair": keys, "count": times}, STORED_PAIR)
            ahead, following = _merged(
                rows["first"], {"following": times.astype("i8"), **{name: (np.minimum(times, 3) == n).astype("u4") for n, name in ((1, "ones"), (2, "twos"), (3, "more"))}}, {}
            )
            behind, preceding = _merged(rows["second"], {"count": times.astype("i8"), "before": np.ones(len(times), "u4")}, {})
            words = np.union1d(ahead, behind)
            table = {"word": words} | {name: np.zeros(len(words), kind) for name, kind in WORD.items() if name != "word"}
            for own, values in ((ahead, following), (behind, preceding)):
                place = np.searchsorted(words, own)
                for name in values:
                    table[name][place] = values[name]
            dealt = _dealt(words, table, WORD, bits)
            first = np.arange(dealt.num_rows) == 0
            numbers = [pa.array(np.where(first, np.count_nonzero(times == n), 0)) for n in (1, 2, 3, 4)]
            yield pa.RecordBatch.from_arrays([*dealt.columns, *numbers], ["slot", "packed", "n1", "n2", "n3", "n4"])

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_pairs = np.zeros(4, "i8")

        def passing() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                of_pairs[:] += [pc.sum(batch[f"n{n}"]).as_py() or 0 for n in (1, 2, 3, 4)]
                yield batch

        for slot, rows in _slots(passing(), WORD):
            words, rows = _merged(rows.pop("word"), rows, {})
            _write(folder, f"words-{slot}", {"word": words} | rows, WORD)
            before = rows["before"]
            yield summed(rows["count"].sum(), np.count_nonzero(rows["count"]), before.sum(), *(np.count_nonzero(before == n) for n in (1, 2, 3, 4)), 0, 0, 0, 0)
        yield summed(*[0] * 7, *of_pairs)

    names = ["tokens", "words", "pairs", *(f"{kind}{n}" for kind in ("words", "pairs") for n in (1, 2, 3, 4))]
    summed = lambda *totals: pa.RecordBatch.from_arrays([pa.array([int(n)]) for n in totals], names)

    # every slot is a task of its own, whatever the number of slots
    by_slot = lambda df: df.repartitionById(1 << bits, F.col("slot")).sortWithinPartitions("slot")
    counted = by_slot(docs.select("text").mapInArrow(count, "slot int, packed binary"))
    partial = by_slot(counted.mapInArrow(store_pairs, "slot int, packed binary, n1 long, n2 long, n3 long, n4 long"))
    totals = partial.mapInArrow(store_words, ", ".join(f"{name} long" for name in names)).agg(*map(F.sum, names)).first()
    tokens, words, pairs, *numbers = (int(n or 0) for n in totals)
    of_words, of_pairs = numbers[:4], numbers[4:]
    off = discounts(*of_words)
    spare = (off[0] * of_words[0] + off[1] * of_words[1] + off[2] * (words - of_words[0] - of_words[1])) / pairs if pairs else 1.0
    return Model(folder, bits, tokens, words, pairs, discounts(*of_pairs), off, spare)


def token_scores(model: Model, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each token was counted, and the log10 probability of each after the word before it."""
    off = lambda counts, by: np.array([0.0, *by])[np.minimum(counts, 3)]
    words, place = np.unique(np.concatenate([tokens, before]), return_inverse=True)
    known = _looked_up(model, "words", WORD, words)
    alone = (known["before"] - off(known["before"], model.word_discounts)) / max(model.pairs, 1) + model.spare / (model.words + 1)
    own, context = place[: len(tokens)], {name: values[place[len(tokens) :]] for name, values in known.items()}
    keys, place = np.unique(pair_keys(before, tokens), return_inverse=True)
    counts = _looked_up(model, "pairs", STORED_PAIR, keys)["count"][place]
    following = np.maximum(context["following"], 1)
    left = sum(context[name] * by for name, by in zip(("ones", "twos", "more"), model.pair_discounts)) / following
    left = np.where(context["following"] > 0, left, 1.0)
    return known["count"][own], np.log10((counts - off(counts, model.pair_discounts)) / following + left * alone[own])


def score(docs: DataFrame, model: Model, keys: list[str]) -> DataFrame:
    """``keys`` of every row with n_tokens, n_known, base_score and score of its whole text.

    ``score`` is the model's log10 probability of the text with its end;
    ``base_score`` that of single words with one half added to every count. A
    text's perplexity is 10 to the power of -score / n_tokens. A null text is
    empty and has only its end.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, "_text"):
            tokens, before, starts = tokens_of(part["_text"])
            counts, scores = token_scores(model, tokens, before)
            base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
            found = [np.diff(np.append(starts, len(tokens))), *(np.add.reduceat(x, starts) for x in ((counts > 0).astype("i8"), base, scores))]
            yield pa.RecordBatch.from_arrays([*(part[k] for k in keys), *map(pa.array, found)], [*keys, "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(*keys, F.col("text").alias("_text"))
    types = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.mapInArrow(measure, f"{types}, n_tokens long, n_known long, base_score double, score double")


def score_held_out_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that has not seen every fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = fit(docs.filter(~held_out))
    return score(docs, model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
