"""Greedy word-piece counts by a linear longest-match automaton.

Word pieces are taken greedily: the longest vocabulary piece that begins the
word, then the longest continuation piece, and so on.  The vocabulary is a
trie.  Each node also has a failure link, which is where matching goes on when
no longer piece fits, and the number of pieces that are completed by following
it.  A word is then read once, letter by letter, adding up those numbers; no
piece is ever built and no letter is read twice.
"""

from __future__ import annotations

import json
from array import array
from collections import deque
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tripmart.llm.ragged import encode_pieces, text_slices

_ROOT, _WITHIN, _FAIL = 0, 1, -1


class PieceCounter:
    """Counts greedy pieces of words; ``starts`` begin a word and ``inner`` continue one.

    A word with a place where no piece fits counts as one unknown token.
    """

    def __init__(self, starts: set[str], inner: set[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        piece_end = [False, False]
        for root, pieces in ((_ROOT, starts), (_WITHIN, inner)):
            for piece in sorted(pieces):
                node = root
                for letter in piece:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                        piece_end.append(False)
                    node = self.next[node][letter]
                piece_end[node] = node > _WITHIN
        self.fail, self.popped = [_FAIL] * len(self.next), [0] * len(self.next)
        self._link(piece_end)

    def _link(self, piece_end: list[bool]) -> None:
        queue = deque([_ROOT, _WITHIN])
        while queue:
            parent = queue.popleft()
            for letter, node in self.next[parent].items():
                if piece_end[node]:
                    self.fail[node], self.popped[node] = _WITHIN, 1
                else:
                    at, popped = self.fail[parent], self.popped[parent]
                    while at != _FAIL and letter not in self.next[at]:
                        at, popped = self.fail[at], popped + self.popped[at]
                    if at != _FAIL:
                        self.fail[node], self.popped[node] = self.next[at][letter], popped
                queue.append(node)

    def count(self, word: str) -> int:
        node, total = _ROOT, 0
        for letter in word:
            while letter not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node == _FAIL:
                    return 1
            node = self.next[node][letter]
        while node != _WITHIN:
            if node in (_ROOT, _FAIL):
                return min(1, len(word))
            total += self.popped[node]
            node = self.fail[node]
        return total


def word_pieces(path: str) -> tuple[set[str], set[str]]:
    """Word-start and continuation pieces of a byte-level vocabulary file, in its byte letters.

    Tokens written with a leading space begin words; the others continue them.
    Single bytes can stand at either place, so every word can be cut.
    """
    vocab = json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
    letters = {t for t in vocab if len(t) == 1}
    starts = {t[1:] for t in vocab if t[0] == "Ġ" and len(t) > 1 and "Ġ" not in t[1:]}
    return starts | letters, {t for t in vocab if "Ġ" not in t} | letters


#: How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTERS = {b: b for b in _PRINTED} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def count_tokens(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Number of greedy word pieces in a text column, as ``bigint``.

    Words are separated by ASCII white space.  NULL, empty and blank texts have
    no tokens.  The vocabulary is broadcast; its size is that of the file.
    """
    pieces = spark.sparkContext.broadcast(word_pieces(tokenizer_path))

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(*pieces.value)

        def lengths(words: list[str]) -> list[bytes]:
            return [array("i", [counter.count(w.encode().decode("latin-1").translate(_LETTERS))]).tobytes()
                    if w else b"" for w in words]

        for texts in batches:
            for part in text_slices(texts):
                counts, offsets = encode_pieces(pc.ascii_split_whitespace(part), lengths)
                total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                yield pa.array(np.diff(total[offsets]))

    return count(text)
