"""Cut texts into hashed tokens straight from Arrow's UTF-8 buffers, without a Python string for each token."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to a token. White space alone parts words; terms are runs of letters, digits and all non-ASCII characters.
WORD_BYTES = np.array([b not in b"\x20\x09\x0a\x0b\x0c\x0d" for b in range(256)])
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], "u1")
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], "u8")
_LONG_TOKEN = 512
_BATCH_BYTES = 4_000_000


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (an invertible mixing function)."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches of ``data``, which has 8 spare bytes at its end."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    out = (ends - starts).astype("u8")
    some, at = np.flatnonzero(ends - starts <= _LONG_TOKEN), starts
    for n in np.flatnonzero(ends - starts > _LONG_TOKEN).tolist():
        out[n] = int.from_bytes(hashlib.blake2b(data[starts[n] : ends[n]], digest_size=8).digest(), "little")
    at = starts[some]
    while len(some):
        left = ends[some] - at
        out[some] = mix(out[some] ^ (words[at] & _MASKS[np.minimum(left, 8)]))
        more = left > 8
        some, at = some[more], at[more] + 8
    return out


def hashed_tokens(texts: pa.Array, token_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all ``texts``, A-Z lower-cased, text after text, and how many each text has. Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, "i8")[texts.offset : texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    if not size:
        return np.zeros(0, "u8"), np.zeros(len(texts), "i8")
    data = np.zeros(size + 8, "u1")
    data[:size] = _LOWER[np.frombuffer(buffer, "u1", size, int(bounds[0]))]
    bounds = bounds - bounds[0]
    inside = token_bytes[data[:size]]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # a text's border also parts two tokens
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < size)]
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return _hashes(data, starts, ends), np.diff(np.searchsorted(starts, bounds))


def in_parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``_BATCH_BYTES`` of text each, so that long texts don't pile up."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype="i8")
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(int(np.searchsorted(sizes, before + _BATCH_BYTES, "right")), at + 1)
            yield batch.slice(at, end - at)
            at = end
