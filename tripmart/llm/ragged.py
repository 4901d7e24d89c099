"""Arrow helpers for columns whose rows hold many words or tokens.

A batch of texts is cut into slices of a few megabytes, each slice is split
into pieces, and every distinct piece is looked up once.  The looked-up values
are then laid out again in text order with array arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``max_bytes`` (one longer text makes its own slice); NULL is empty text."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(size) - size) // max_bytes
    cuts = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(texts)]):
        if end > start:
            yield texts.slice(start, end - start)


class RecentValues:
    """A bounded look-up table that forgets what has not been used lately.

    Entries live in two generations of at most ``size`` each.  When the young
    one is full it becomes the old one, and what is read from there is young again.
    """

    def __init__(self, size: int):
        self.size, self.young, self.old = size, {}, {}

    def get(self, key: str) -> bytes | None:
        value = self.young.get(key)
        if value is None:
            value = self.old.get(key)
            if value is not None:
                self.put(key, value)
        return value

    def get_all(self, keys: list[str]) -> list[bytes | None]:
        values = list(map(self.young.get, keys))
        return [self.get(key) if value is None and key in self.old else value for key, value in zip(keys, values)]

    def put(self, key: str, value: bytes) -> None:
        if len(self.young) >= self.size:
            self.old, self.young = self.young, {}
        self.young[key] = value


def encode_pieces(pieces: pa.ListArray, encode: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, offsets)``: the ids of all pieces in order, and where each text's ids begin and end.

    ``encode`` gives the ids of distinct pieces as packed 32-bit integers.
    """
    coded = pieces.flatten().dictionary_encode()
    values = encode(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    if not values:
        return np.zeros(0, np.int32), np.zeros(len(pieces) + 1, np.int64)
    codes = coded.indices.to_numpy()
    length = np.fromiter(map(len, values), np.int64, len(values)) // 4
    begin = np.cumsum(length) - length
    count = length[codes]
    ends = np.cumsum(count)
    position = np.arange(ends[-1]) - np.repeat(ends - count - begin[codes], count)
    ends = np.concatenate([[0], ends])
    rows = pieces.offsets.to_numpy().astype(np.int64)
    return np.frombuffer(b"".join(values), np.int32)[position], ends[rows - rows[0]]
