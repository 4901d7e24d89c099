"""BPE ids, packed token files and greedy piece counts against the tokenizer library and brute force."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripmart.llm.bpe import bpe_decode, bpe_encode
from tripmart.llm.packed import TextEncoder, pack, read_packed, text_encoder, unpack, write_packed
from tripmart.llm.tokencount import PieceCounter, count_tokens

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with odd spacing, letters and token names.
TEXTS = [None, "", "  ", "\n", "The the, the.\nAnd a  double  space", " leading", "trailing ", "tab\there",
         "it's 12 3.4 ok., ΣΑΣ İstanbul e\u0301 ﬁ 漢字 👍🏽", "x <|endoftext|> y<|startoftext|>", "\u0301 a\x1cb\u00a0c",
         "longword" * 400, "Same text", "Same text"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i != 3 else None, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_tokens string")


def test_bpe_equals_library(spark, docs):
    library = Tokenizer.from_file(WORDS)
    rows = docs.select("text", bpe_encode(spark, "text", WORDS).alias("ids"))
    for r in rows.withColumn("decoded", bpe_decode("ids", WORDS)).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_packed_files_round_trip(spark, docs, tmp_path):
    write_packed(docs, f"{tmp_path}/tokens", BYTES, end_id=2)
    library, start = Tokenizer.from_file(BYTES), 0
    got = sorted(read_packed(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *(i for i in range(len(TEXTS)) if i != 3)]
    for r in got:
        text = TEXTS[3 if r.doc_id is None else r.doc_id] or ""
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_white_space_that_merges_into_tokens():
    # Made-up texts whose no-break spaces share tokens with the white space beside them.
    texts = ["foo \u00a0 \u00a0\u00a0 bar", "\u00a0", "plain words after", "\nfirst", "a\u00a0b c\u00a0"]
    library, encoder = Tokenizer.from_file(BYTES), TextEncoder(open(BYTES, encoding="utf-8").read())
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [r.tolist() for r in encoder(pa.array(texts))] == want
    words = ["foo", "\u00a0", "\u00a0\u00a0", "bar"]
    assert [np.frombuffer(i, np.int32).tolist() for i in encoder.pieces(words)] == [
        library.encode(" " + w, add_special_tokens=False).ids for w in words]


def test_later_tasks_find_the_words_of_earlier_ones():
    spec = open(BYTES, encoding="utf-8").read()
    text_encoder(spec)(pa.array(["some quixotic words"]))
    ids = Tokenizer.from_file(BYTES).encode(" quixotic", add_special_tokens=False).ids
    assert np.frombuffer(text_encoder(spec).recent.get("quixotic"), np.int32).tolist() == ids


def test_packed_files_of_empty_table(spark, docs, tmp_path):
    write_packed(docs.limit(0), f"{tmp_path}/tokens", BYTES, end_id=2)
    assert read_packed(spark, f"{tmp_path}/tokens").count() == 0


@pytest.mark.parametrize("bits", [1, 5, 8, 16, 17, 32])
def test_unpack_any_range(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 500)
    assert (unpack(pack(ids, bits), bits, 0, 500) == ids).all()
    assert (unpack(pack(ids, bits), bits, 123, 77) == ids[123:200]).all()


def greedy_count(word, starts, inner):
    at = count = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in (inner if at else starts)), None)
        if end is None:
            return 1
        at, count = end, count + 1
    return count


def test_piece_counter_equals_greedy_search():
    rng = random.Random(5)

    def some(n):
        return {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(n)}

    for _ in range(500):
        starts, inner = some(rng.randint(0, 8)), some(rng.randint(0, 8))
        counter = PieceCounter(starts, inner)
        for word in some(20) | {"", "abcabcabcabc"}:
            assert counter.count(word) == greedy_count(word, starts, inner)


def test_token_counts_of_odd_texts(spark, docs):
    counts = [r[0] for r in docs.select(count_tokens(spark, "text", BYTES)).collect()]
    assert counts[:4] == [0, 0, 0, 0] and min(counts[4:]) > 0
