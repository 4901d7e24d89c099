"""Benchmark decontamination by suffix arrays over the training text.

Documents are searched shard by shard (a shard is a few megabytes of text in
one task).  A shard's suffix array holds its word suffixes in sorted order,
cut at the window length; suffixes that begin with a word pair no benchmark
window begins with cannot match and are left out.  Every benchmark window is
found by binary search, which yields all places where it occurs verbatim.
Overlapping occurrences join into the longest matched spans.

The benchmark is cut into blocks of bounded size, which Spark tasks prepare.
Each block takes one pass over the documents, so neither the driver nor a task
ever holds more than one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tripmart.llm.ragged import text_slices
from tripmart.session import checkpoint_root
from tripmart.sources.sinks import store_aside

WINDOW = 10
#: Benchmark text searched in one pass over the documents, in characters.
BLOCK_CHARS = 32_000_000

#: Letters, digits and all non-ASCII bytes are word bytes; the rest separates words.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
                    for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of letters, digits and non-ASCII characters; NULL has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass
class BenchmarkWindows:
    """Distinct windows of one benchmark block, as sorted keys of word numbers, with the items that hold them."""

    vocabulary: dict[bytes, int]
    keys: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]
    window: int

    @classmethod
    def of(cls, rows: list[tuple[str | None, str | None]], window: int) -> BenchmarkWindows:
        vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in rows:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in text_words(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[i:i + window]), set()).update([item] if item is not None else [])
        order = sorted(found)
        table = np.zeros((len(order), window), np.uint32)
        for row, key in zip(table, order):
            row[:len(key)] = key
        return cls(vocabulary, table, np.array([len(k) for k in order], np.int64), [sorted(found[k]) for k in order],
                   window)


def _sort_keys(table: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows; trailing zeros end a row."""
    return np.ascontiguousarray(table.astype(">u4")).view(f"S{4 * table.shape[1]}").ravel()


class ShardSearch:
    """Finds the windows of one benchmark block in shards of training text."""

    def __init__(self, windows: BenchmarkWindows):
        self.windows = windows
        first = windows.keys.astype(np.int64)
        self.starts = np.unique(first[:, 0] << 32 | first[:, 1]) if len(first) else np.zeros(0, np.int64)
        self.single = np.unique(first[windows.lengths == 1, 0]) if len(first) else np.zeros(0, np.int64)
        self.low = _sort_keys(windows.keys)
        # A short window matches every suffix that begins with it: search up to the last such suffix.
        past = windows.keys.copy()
        past[np.arange(windows.window) >= windows.lengths[:, None]] = 0xFFFFFFFF
        self.high = _sort_keys(past)

    def suffixes(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shard's suffix array: sorted suffix keys and their positions (0 marks words no window holds)."""
        following = np.append(words[1:], 0)
        may_match = np.isin(words << 32 | following, self.starts) | np.isin(words, self.single)
        at = np.flatnonzero(may_match & (words > 0))
        padded = np.concatenate([words, np.zeros(self.windows.window, np.int64)])
        table = padded[at[:, None] + np.arange(self.windows.window)]
        table[np.logical_or.accumulate(table == 0, axis=1)] = 0
        keys = _sort_keys(table)
        order = np.argsort(keys, kind="stable")
        return keys[order], at[order]

    def matches(self, words: np.ndarray) -> list[tuple[int, int]]:
        """``(position, window number)`` of every occurrence in the shard."""
        keys, at = self.suffixes(words)
        begin, end = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        return [(int(p), int(w)) for w in np.flatnonzero(end > begin) for p in at[begin[w]:end[w]]]


_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])
_FOUND_DDL = ("struct<n_words: bigint, n_hit: bigint, spans: array<struct<start: int, length: int>>, "
              "items: array<string>>")


def _merge_spans(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping or touching ``(start, end)`` word ranges joined, as ``start`` and ``length``."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return [{"start": a, "length": b - a} for a, b in joined]


def _search_shard(search: ShardSearch, texts: pa.Array, earlier: list[dict | None]) -> list[dict]:
    windows, number = search.windows, search.windows.vocabulary.get
    words: list[int] = []
    begins = [0]
    for text in texts:
        words.extend([number(w, 0) for w in text_words(text.as_py())])
        words.append(0)  # no suffix runs on into the next document
        begins.append(len(words))
    spans: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[str]] = {}
    found = search.matches(np.array(words, np.int64))
    rows = np.searchsorted(begins, [p for p, _ in found], "right") - 1 if found else []
    for row, (position, window) in zip(rows, found):
        start = position - begins[row]
        spans.setdefault(row, []).append((start, start + int(windows.lengths[window])))
        items.setdefault(row, set()).update(windows.items[window])
    results = []
    for row, before in enumerate(earlier):
        before = before or {"spans": [], "items": []}
        merged = _merge_spans(spans.get(row, []) + [(s["start"], s["start"] + s["length"]) for s in before["spans"]])
        results.append({"n_words": begins[row + 1] - begins[row] - 1, "n_hit": sum(s["length"] for s in merged),
                        "spans": merged, "items": sorted(items.get(row, set()) | set(before["items"]))})
    return results


def _prepared_blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int,
                     block_chars: int) -> Iterator[bytes]:
    """Blocks of about ``block_chars`` of benchmark text, each prepared for the search by one task.

    The driver only hands on finished blocks, one at a time.  Repeated rows count once.
    """
    rows = (benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
            .where(F.col("text").isNotNull()).distinct())
    chars = rows.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    blocks = chars // block_chars + 1

    def prepare(block: pa.Table) -> pa.Table:
        pairs = list(zip(block["item"].to_pylist(), block["text"].to_pylist()))
        return pa.table({"block": [pickle.dumps(BenchmarkWindows.of(pairs, window))]})

    dealt = rows.withColumn("number", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    for row in store_aside(dealt.groupBy("number").applyInArrow(prepare, "block binary"), "benchmark").toLocalIterator():
        yield bytes(row["block"])


def find_benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                           item_text_col: str = "text", window: int = WINDOW,
                           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a ``matches`` column: ``n_words``, ``n_hit``, matched word ``spans`` and benchmark ``items``.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window, one without words has none.  ``n_hit`` counts document
    words inside any occurrence.  NULL and empty texts have no words; NULL item
    ids mark words as hit but are not listed.  An existing ``matches`` column is
    replaced.  One scan of the documents serves each ``block_chars`` of
    benchmark text; between scans the rows are checkpointed.
    """
    spark = docs.sparkSession
    found, passes = docs.withColumn("matches", F.lit(None).cast(_FOUND_DDL)), 0
    nothing = pickle.dumps(BenchmarkWindows.of([], window))
    for block in _prepared_blocks(benchmark, item_col, item_text_col, window, block_chars):
        if passes:
            checkpoint_root(spark)
            found = found.checkpoint()
        found = found.withColumn("matches", _search_column(spark, block, text_col, "matches"))
        passes += 1
    return found if passes else found.withColumn("matches", _search_column(spark, nothing, text_col, "matches"))


def _search_column(spark, block: bytes, text_col: str, earlier_col: str) -> Column:
    windows = spark.sparkContext.broadcast(block)

    @arrow_udf(_FOUND_DDL)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = ShardSearch(pickle.loads(windows.value))
        for texts, earlier in batches:
            results, at = [], 0
            for part in text_slices(texts):
                results += _search_shard(shards, part, earlier.slice(at, len(part)).to_pylist())
                at += len(part)
            yield pa.array(results, _FOUND)

    return search(text_col, earlier_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with their columns unchanged."""
    found = find_benchmark_matches(docs.select(F.struct("*").alias("row"), F.col(options.pop("text_col", "text"))
                                               .alias("text")), benchmark, text_col="text", **options)
    return found.where(F.col("matches.n_hit") == 0).select("row.*")
