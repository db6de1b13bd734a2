"""Score document quality by attention over passages, learned from document labels.

A text is cut into passages of equal size in bytes. Each passage is encoded by
how often it uses each byte and each hashed pair of bytes and by how little it
adds to the text before it when compressed, projected to a small hidden vector. Gated attention weighs the passages of a document, and the
weighted sum gives its score, so labels are needed for documents only. A few
bad passages can sink a long text, and no part of a text is left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotmap.llm.tables import read

PASSAGE_BYTES = 1024
COUNTED = 512
FEATURES = COUNTED + 2
HIDDEN = 24
#: Most labelled documents that the classifier is fitted on, and most passages in one of them.
TRAINING_DOCS = 3000
TRAINING_PASSAGES = 24
GOOD_SCORE = 0.3


def _novelty(data: bytes, rows: int) -> np.ndarray:
    """Each passage's compressed size for its length, given the text before it, and its length."""
    packer = zlib.compressobj(1)
    out = np.zeros((rows, 2), "f4")
    for n in range(rows):
        passage = data[n * PASSAGE_BYTES : (n + 1) * PASSAGE_BYTES]
        size = len(packer.compress(passage)) + len(packer.flush(zlib.Z_SYNC_FLUSH))
        out[n] = 2 * min(size / (len(passage) + 30), 1), len(passage) / PASSAGE_BYTES
    return out


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of the texts, and each text's number of passages (one if empty)."""
    blocks, counts = [], np.ones(len(texts), "i8")
    for n, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        counts[n] = rows = max(1, -(-len(data) // PASSAGE_BYTES))
        at = np.arange(len(data)) // PASSAGE_BYTES * COUNTED
        pairs = (data[:-1].astype("i8") * 31 + data[1:]) % 256 + 256 + at[:-1] if len(data) else at
        used = np.bincount(at + data, minlength=rows * COUNTED) + np.bincount(pairs, minlength=rows * COUNTED)
        used = np.sqrt(used.reshape(rows, COUNTED).astype("f4"))
        used /= np.maximum(np.linalg.norm(used, axis=1, keepdims=True), 1)
        blocks.append(np.hstack([used, _novelty(data.tobytes(), rows)]))
    return (np.concatenate(blocks) if blocks else np.zeros((0, FEATURES), "f4")), counts


@dataclass
class PassageAttention:
    """Weights of the passage encoder, the attention gate and the score."""

    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        doc = np.repeat(np.arange(len(counts)), counts)
        hidden = np.tanh(passages @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(hidden @ w["value"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        raw = (value * gate) @ w["attend"]
        raw = np.exp(raw - np.maximum.reduceat(raw, starts)[doc])
        attention = raw / np.add.reduceat(raw, starts)[doc]
        pooled = np.add.reduceat(hidden * attention[:, None], starts)
        score = 1 / (1 + np.exp(-(pooled @ w["score"] + w["score_bias"])))
        return {"doc": doc, "starts": starts, "hidden": hidden, "value": value, "gate": gate, "attention": attention, "pooled": pooled, "score": score}

    def gradients(self, passages: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        w, f = self.weights, self.forward(passages, counts)
        doc, hidden, attention = f["doc"], f["hidden"], f["attention"]
        error = (f["score"] - labels) / len(labels)
        to_pooled = error[:, None] * w["score"]
        to_attention = (to_pooled[doc] * hidden).sum(1)
        to_raw = attention * (to_attention - np.add.reduceat(attention * to_attention, f["starts"])[doc])
        to_gated = to_raw[:, None] * w["attend"]
        to_value = to_gated * f["gate"] * (1 - f["value"] ** 2)
        to_gate = to_gated * f["value"] * f["gate"] * (1 - f["gate"])
        to_hidden = to_pooled[doc] * attention[:, None] + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_hidden *= 1 - hidden**2
        return {
            "encode": passages.T @ to_hidden, "encode_bias": to_hidden.sum(0), "value": hidden.T @ to_value,
            "gate": hidden.T @ to_gate, "attend": (f["value"] * f["gate"]).T @ to_raw,
            "score": f["pooled"].T @ error, "score_bias": error.sum(keepdims=True),
        }


def fit(passages: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 128, seed: int = 7) -> PassageAttention:
    """Fit by Adam on batches of whole documents; the same input gives the same weights."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "value": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
    weights = {k: rng.normal(0, 1 / np.sqrt(s[0]) if len(s) > 1 else 0.1, s) for k, s in shapes.items()}
    weights["encode"] *= 4
    model = PassageAttention(weights)
    mean, spread = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    starts, step = np.concatenate([[0], np.cumsum(counts)[:-1]]), 0
    while step < steps:
        order = rng.permutation(len(counts))
        for at in range(0, len(order), batch):
            chosen, step = order[at : at + batch], step + 1
            rows = np.concatenate([np.arange(starts[d], starts[d] + counts[d]) for d in chosen])
            for k, g in model.gradients(passages[rows], counts[chosen], labels[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                weights[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return model


def held_out(doc_id: str) -> Column:
    """Whether a document is kept for testing: a fifth of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> PassageAttention | None:
    """A classifier fitted on at most ``TRAINING_DOCS`` labelled documents, or None without labels.

    ``labels`` has doc_id and quality (1 good, 0 bad). Held-out documents and
    null labels are never used. The sample is chosen by a hash of the id; only
    documents of at most ``TRAINING_PASSAGES`` passages are fitted on, and only
    their features reach the Spark driver.
    """
    usable = labels.filter(~held_out("doc_id") & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = usable.orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_DOCS)
    short = docs.filter(F.octet_length("text") <= TRAINING_PASSAGES * PASSAGE_BYTES)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            passages, counts = encode_passages(frame["text"].tolist())
            ends = np.cumsum(counts)
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "quality": frame["quality"],
                "passages": [passages[e - c : e].astype("f2").tobytes() for e, c in zip(ends, counts)],
            })

    rows = (
        short.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .mapInPandas(encode, "doc_id long, quality int, passages binary").toPandas()
    )
    if rows.empty:
        return None
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    passages = [np.frombuffer(p, "f2").reshape(-1, FEATURES).astype("f4") for p in rows["passages"]]
    return fit(np.concatenate(passages), np.array([len(p) for p in passages]), rows["quality"].to_numpy("f8"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that a document's whole text is good.

    Only the text is read for a score. A null text scores like an empty one;
    without any usable label every score is 0.5. Other columns pass through,
    a former ``score`` is replaced.
    """
    model = train(docs, labels)
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = [np.zeros(0)]
            for at in range(0, len(texts), 256):
                scores.append(model.forward(*encode_passages(texts.iloc[at : at + 256].tolist()))["score"])
            yield pd.Series(np.concatenate(scores))

    return docs.withColumn("score", score("text"))


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, read(spark, folder, "labels")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is good enough, with their own columns."""
    own = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    return score_quality(own, labels).filter(F.col("score") >= GOOD_SCORE).select("document.*")
