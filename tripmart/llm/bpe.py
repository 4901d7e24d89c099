"""Byte-pair encoding and decoding with forced-boundary splitting.

A merge can only ever produce a vocabulary token, so two neighbouring bytes
that occur side by side in no token are always separated in the result.  Words
are cut at those certain boundaries, the fragments are encoded independently,
and their ids are concatenated.  The cuts hold for any text; they keep merge
loops short however long a word is.

The tokenizer is a ``tokenizers`` JSON file with a BPE model.  Its own
normaliser and word splitter are used, so ids equal the library's.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tripmart.llm.ragged import RecentValues, encode_pieces, text_slices

#: Words remembered in a task, twice over; words of running text recur.
RECENT_WORDS = 100_000

#: Letters below this one are their own normal form, and stay letters in lower case where ``isalpha`` says so.
LATIN_END = "\u0250"
#: How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: b for b in _PRINTED} | {b: 256 + i for i, b in enumerate(b for b in range(256)
                                                                            if b not in _PRINTED)}


class ForcedBoundaryBpe:
    """Ids of white-space-free text pieces under one tokenizer description (JSON text)."""

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        described = json.loads(spec)
        vocab, suffix = described["model"]["vocab"], described["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in described["model"]["merges"]]
        #: One model for a word's last fragment, which carries the word-end mark, and one for those before it.
        self.last, self.inner = self.library.model, BPE(vocab, merges)
        bare = {token.removesuffix(suffix) for token in vocab}
        self.adjacent = {pair for token in bare for pair in zip(token, token[1:])}
        self.added = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.stops = {"": b"", ".": self.encode_word("."), ",": self.encode_word(",")}
        self.recent = RecentValues(RECENT_WORDS)

    def split(self, word: str) -> list[str]:
        """``word`` (in the model's byte letters) cut at every certain boundary."""
        if all(map(self.adjacent.__contains__, zip(word, word[1:]))):
            return [word]
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.adjacent]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def encode_word(self, word: str) -> bytes:
        """The ids of one word: its fragments' ids one after the other."""
        *heads, tail = self.split(word)
        tokens = [t.id for f in heads for t in self.inner.tokenize(f)] + [t.id for t in self.last.tokenize(tail)]
        return array("i", tokens).tobytes()

    def encode_text(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer's own rules for marks, normal forms and words."""
        ids = b""
        for part in self.special.split(text) if self.special else [text]:
            if part in self.added:
                ids += array("i", [self.added[part]]).tobytes()
            elif part:
                words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                ids += b"".join([self.encode_word(word) for word, _ in words])
        return ids

    def piece_ids(self, piece: str) -> bytes:
        """Ids of a piece without white space; a Latin word and the full stop or comma after it are looked up apart."""
        stop = piece[-1:] if piece[-1:] in (".", ",") and piece[:-1].isalpha() else ""
        word = (piece[:-1] if stop else piece).lower()
        ids = self.recent.get(word)
        if ids is None:
            if word.isascii() and word.isalpha():
                ids = self.encode_word(word)
            elif word.isalpha() and max(word) < LATIN_END:
                ids = self.encode_word(word.encode().decode("latin-1").translate(BYTE_LETTERS))
            else:
                return self.encode_text(piece)
            self.recent.put(word, ids)
        return ids + self.stops[stop]

    def __call__(self, pieces: list[str]) -> list[bytes]:
        return [self.piece_ids(p) for p in pieces]


def read_tokenizer(path: str) -> str:
    """The tokenizer description at ``path``, for a model that lower-cases and drops white space."""
    spec = Path(path).read_text(encoding="utf-8")
    described = json.loads(spec)
    if not described["model"].get("end_of_word_suffix") or described["decoder"] is not None:
        raise ValueError(f"{path} is not a BPE vocabulary with word-end marks and plain decoding")
    return spec


def bpe_encode(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Token ids (``array<int>``) of a text column; NULL and empty texts give an empty array.

    The vocabulary is read once on the driver and broadcast: its size is that
    of the file, whatever the corpus.
    """
    spec = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_all = ForcedBoundaryBpe(spec.value)
        for texts in batches:
            for part in text_slices(texts):
                ids, offsets = encode_pieces(pc.ascii_split_whitespace(part), encode_all)
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    return encode(text)


def bpe_decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Text of an id column: the vocabulary tokens, word-end marks included, joined by one space.

    The vocabulary becomes one constant array that ids are looked up in, so
    decoding runs inside Spark's own expressions.  NULL stays NULL.
    """
    described = json.loads(read_tokenizer(tokenizer_path))
    names = {i: token for token, i in described["model"]["vocab"].items()}
    names |= {t["id"]: t["content"] for t in described["added_tokens"]}
    tokens = F.split(F.lit(" ".join(names[i] for i in range(len(names)))), " ")
    return F.array_join(F.transform(ids, lambda i: F.element_at(tokens, i + 1)), " ")
