"""Token ids of a corpus as bit-packed blocks.

Every id takes the minimum number of bits its vocabulary needs.  A block holds
the ids of some consecutive documents as one run of bits, with the documents'
ids and token counts beside it.  A running sum of the counts gives the bit
where each document begins, so numpy unpacks a whole block, or any document in
it, in one step.  Blocks are rows of Parquet files in ascending document order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.ragged import RecentValues, encode_pieces, text_slices

#: Words remembered in a task, twice over, and the text whose distinct words are looked up together.
RECENT_PIECES = 300_000
SLICE_BYTES = 8 << 20
BLOCKS_DDL = "part int, block int, bits int, doc_ids array<bigint>, n_tokens array<bigint>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as little-endian runs of ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits(ids.astype(np.int64)[:, None] >> np.arange(bits) & 1, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on, as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, start * bits // 8).astype("<u4")
    first = start * bits
    some = np.frombuffer(packed, np.uint8)[first // 8:(first + count * bits + 7) // 8]
    flat = np.unpackbits(some, bitorder="little")[first % 8:first % 8 + count * bits]
    return (flat.reshape(count, bits) @ (1 << np.arange(bits, dtype=np.int64))).astype("<u4")


class TextEncoder:
    """Ids of whole texts by the ``tokenizers`` library, which sees every recent word only once.

    Byte-level vocabularies never join letters across a single space, so a text
    can be cut before each one.  White space that follows white space, or begins
    a text, may merge with its neighbours; such texts are encoded whole.
    """

    _SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
    _WHOLE = rf"\A{_SPACE}|{_SPACE}{{2}}"

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        size = self.library.get_vocab_size()
        self.opens_word = np.array([self.library.id_to_token(i).startswith("Ġ") for i in range(size)])
        self.stops = {s: self._whole(s) for s in (".", ",")}
        self.recent = RecentValues(RECENT_PIECES)

    def _each(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text by itself, without the places of its tokens."""
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, np.int32) for one in found]

    def _whole(self, text: str) -> bytes:
        return self._each([text])[0].tobytes()

    def _words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words that each follow a space, encoded together and cut where tokens open a word."""
        for i in range(0, len(words), 200):
            some = words[i:i + 200]
            ids, = self._each([" " + " ".join(some)])
            cuts = np.flatnonzero(self.opens_word[ids])
            if len(cuts) == len(some):
                packed, places = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
                yield from (packed[a:b] for a, b in zip(places, places[1:]))
            else:  # a space became part of another token, so the cuts do not tell the words apart
                yield from (self._whole(" " + word) for word in some)

    def pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces between single spaces; those that begin with a line break follow no space.

        A full stop or comma after letters is a token of its own, so the letters are looked up alone.
        """
        words = [p[:-1] if p.endswith((".", ",")) and p[:-1].isalpha() else p for p in pieces]
        found = self.recent.get_all(words)
        new = list(dict.fromkeys(w for w, ids in zip(words, found) if ids is None))
        plain = [w for w in new if w and w[0] != "\n"]
        fresh = dict(zip(plain, self._words(plain)))
        others = [w for w in new if not w or w[0] == "\n"]
        fresh.update({w: ids.tobytes() for w, ids in zip(others, self._each([w or " " for w in others]))})
        for word, ids in fresh.items():
            self.recent.put(word, ids)
        known = [fresh[w] if ids is None else ids for w, ids in zip(words, found)]
        return [ids if w is p else ids + self.stops[p[-1]] for p, w, ids in zip(pieces, words, known)]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        whole = pc.match_substring_regex(texts, self._WHOLE)
        # A line break in front makes the first word one that follows no space; its own token is cut off again.
        marked = pc.binary_join_element_wise("", pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n"), "\n")
        ids, offsets = encode_pieces(pc.split_pattern(marked, " "), self.pieces)
        rows = [ids[a + 1:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            rows[i] = np.frombuffer(self._whole(texts[int(i)].as_py()), np.int32)
        return rows


@lru_cache(maxsize=1)
def text_encoder(spec: str) -> TextEncoder:
    """The encoder of this Python process; later tasks in it find the words of earlier ones.

    Spark runs a task for every core, so the library starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(spec)


def write_packed(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every document, append ``end_id``, and store the ids as packed blocks under ``path``.

    Documents are stored by ascending id (NULL first, equal ids by a hash of
    their text).  NULL and empty texts hold the end id only.  Texts are ranged
    by id before they are encoded, so each is encoded once.
    """
    text = Path(tokenizer_path).read_text(encoding="utf-8")
    spec = docs.sparkSession.sparkContext.broadcast(text)
    bits = max(Tokenizer.from_str(text).get_vocab_size() - 1, end_id, 1).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = text_encoder(spec.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                rows = encoder(texts)
                joined = np.concatenate([x for row in rows for x in (row, [end_id])])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                    "bits": pa.array([bits], pa.int32()),
                    "doc_ids": pa.array([batch.column(0).slice(at, len(rows)).to_pylist()], pa.list_(pa.int64())),
                    "n_tokens": pa.array([[len(r) + 1 for r in rows]], pa.list_(pa.int64())),
                    "packed": pa.array([pack(joined, bits)], pa.binary())})
                at, block = at + len(rows), block + 1

    ranged = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                         F.xxhash64(text_col).alias("tie"))
    ordered = ranged.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    ordered.mapInArrow(blocks, BLOCKS_DDL).write.parquet(path)


def read_packed(spark, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS_DDL).parquet(path)
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)
                          .alias("size"))
    # One row for each write task is all that is ordered in one place; blocks are summed up within their part.
    before_part = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", before_part.alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("block_start", F.coalesce(F.sum("size").over(in_part), F.lit(0))).join(parts, "part")
              .select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["n_tokens"])
                ids = unpack(row["packed"], row["bits"], 0, int(ends[-1]))
                begins = ends - row["n_tokens"]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "block": pa.array([row["block"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "offset": pa.array(begins, pa.int64()),
                    "n_tokens": pa.array(row["n_tokens"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)], pa.int64())})

    found = blocks.mapInArrow(documents, "part int, block int, doc_id bigint, offset bigint, n_tokens bigint, "
                                         "ids_crc32 bigint")
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
