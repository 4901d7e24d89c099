"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their word shingles differ
in few of them.  To find every pair within ``max_bits`` without comparing all
pairs, the bits are cut into more blocks than can differ.  By the pigeonhole
principle such a pair agrees on at least ``blocks - max_bits`` whole blocks, so
documents are joined on each choice of that many blocks and the Hamming
distance is verified on the candidates.

Exact copies share a fingerprint and are folded into one row before any join,
so a large group of copies costs no more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tripmart.llm.columns import free_names
from tripmart.llm.ragged import text_slices
from tripmart.plans.graph import connected_components
from tripmart.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Blocks that any close pair shares at least.  Three of six make join keys of 32 bits, which few unlike texts share.
SHARED_BLOCKS = 3
BITS = 64
SEED = 42

_LOWER = bytes(range(256)).lower()
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
#: Shingles whose bits are unpacked at once; bounds memory on very long texts.
_CHUNK = 1 << 16


def text_fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: each bit is the majority over the hashes of all word shingles; 0 without words."""
    words = text.encode().translate(_LOWER).translate(_SPACES).split(b" ")
    joined = b" ".join(w for w in words if w)
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(joined)]])
    n = max(1, len(starts) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), np.uint8).reshape(n, 8)
    ones = sum(np.unpackbits(hashes[i:i + _CHUNK], axis=1).sum(0, dtype=np.int64) for i in range(0, n, _CHUNK))
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed ``bigint``; NULL, empty and blank texts give 0."""

    @arrow_udf("bigint")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py(), shingle) for part in text_slices(texts) for t in part],
                           pa.int64())

    return compute(text)


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, shared_blocks: int = SHARED_BLOCKS) -> DataFrame:
    """``(src, dst)`` of all distinct ``fingerprint`` values that differ in 1 to ``max_bits`` bits.

    There are always ``shared_blocks`` more blocks than bits that may differ, so every join key holds some bits.
    """
    if shared_blocks < 1 or max_bits + shared_blocks > BITS:
        raise ValueError(f"cannot cut {BITS} bits into {max_bits} + {shared_blocks} blocks")
    blocks = max_bits + shared_blocks
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, shared_blocks)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed]))
    keyed = prints.select("fingerprint").distinct().select(F.col("fingerprint"), keys.alias("choice", "key"))
    left, right = keyed.withColumnRenamed("fingerprint", "src"), keyed.withColumnRenamed("fingerprint", "dst")
    near = (F.col("src") > F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    return left.join(right, ["choice", "key"]).where(near).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``(<id_col>, content, fingerprint, component, component_id)``.

    ``component_id`` is the smallest id among the documents reachable through
    links of at most ``max_bits`` differing bits (the document's own id when it
    has none).  NULL, empty and blank texts have fingerprint 0 and link to each
    other.  Repeated rows and repeated ids are kept as they are; NULL ids are
    grouped but never name a group that holds other ids.  ``content`` is a hash
    of the text that tells rows with the same id apart, and ``component`` is the
    smallest fingerprint of the group, which tells groups with the same smallest
    id apart.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("content"),
                         fingerprint(text_col, shingle).alias("fingerprint")).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("lowest")).checkpoint()
    groups = connected_components(nodes.select(F.col("fingerprint").alias("id")),
                                  close_pairs(nodes, max_bits)).withColumnRenamed("id", "fingerprint")
    members = nodes.join(groups, "fingerprint")
    named = members.join(members.groupBy("component").agg(F.min("lowest").alias("component_id")), "component")
    return prints.join(named.select("fingerprint", "component", "component_id"), "fingerprint").select(
        id_col, "content", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each group stays.

    The row with the group's smallest id stays; among rows that share that id
    one is chosen by its text.  All columns are kept as they are.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, max_bits)
    keep_id, keep_content, copied = free_names(docs, "keep_id", "keep_content", "copies")
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("content"))
    chosen = groups.groupBy("component").agg(F.min(row).alias("row")).select(
        F.col("row.id").alias(keep_id), F.col("row.content").alias(keep_content))
    copies = groups.groupBy(F.col(id_col).alias(keep_id), F.col("content").alias(keep_content)).agg(
        F.count(F.lit(1)).alias(copied))
    same = (F.col(f"a.{keep_id}").eqNullSafe(F.col(f"b.{keep_id}"))
            & (F.col(f"a.{keep_content}") == F.col(f"b.{keep_content}")))
    chosen = chosen.alias("a").join(copies.alias("b"), same).select("a.*", f"b.{copied}").checkpoint()
    content = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    kept = docs.join(chosen, F.col(id_col).eqNullSafe(F.col(keep_id)) & (content == F.col(keep_content)))
    once = kept.where(F.col(copied) == 1).select(*docs.columns)
    repeated = kept.where(F.col(copied) > 1).dropDuplicates([keep_id, keep_content]).select(*docs.columns)
    return once.unionByName(repeated)
