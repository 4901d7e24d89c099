"""The corpus jobs on small made-up tables, each compared with a plain Python version of what it returns."""

import hashlib
import math
import os
import re
import struct
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

from tests.llm.tables import documents, store
from tripmart.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A stored corpus and ``{doc_id: text}`` of its documents (NULL as an empty text)."""
    docs, rows = documents(spark, 90)
    texts = {r[0]: r[1] or "" for r in rows}
    long_text = max(texts.values(), key=len)
    items = [("b", " ".join(long_text.split()[100:130])), ("a", "alpha BETA gamma"), ("c", None), ("d", "42"),
             ("e", "words that no document holds anywhere at all in this order")]
    root = store(spark, tmp_path_factory.mktemp("corpus") / "tables", documents=docs,
                 benchmark=spark.createDataFrame(items, "item_id string, text string"))
    return root, texts, items


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def rows_by_id(df):
    rows = df.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_round_trip_digests_equal_the_library(spark, corpus):
    root, texts, _ = corpus
    tokenizer = library("word_bpe_49k.json")
    want = {}
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want[i] = (len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))
    assert rows_by_id(queries.run_bpe_round_trip(spark, root)) == want


def test_packed_tokens_equal_the_library(spark, corpus):
    root, texts, _ = corpus
    tokenizer, start, want = library("byte_bpe_50k.json"), 0, {}
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    got = queries.run_packed_tokens(spark, root).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert rows_by_id(got) == want


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark, corpus):
    root, texts, _ = corpus
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            least = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    got = rows_by_id(queries.run_simhash_groups(spark, root))
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_benchmark_report_equals_plain_search(spark, corpus):
    root, texts, items = corpus

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = [(i, tuple(w[s:s + 10])) for i, text in items for w in [words(text)] if w
               for s in range(max(1, len(w) - 9))]
    want = {}
    for doc, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
        want[doc] = (len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert {w[4] for w in want.values()} == {True, False}
    assert rows_by_id(queries.run_benchmark_matches(spark, root)) == want


def test_fingerprints_of_edited_texts(spark, corpus):
    root, texts, _ = corpus
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    got = {r.doc_id: r for r in queries.run_merkle_fingerprints(spark, root).collect()}
    assert set(got) == set(texts)
    prints = {}
    for i, text in texts.items():
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[following[i]][:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(edited))
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
        prints.setdefault(text, set()).add(got[i].fingerprint)
        prints.setdefault(edited, set()).add(got[i].edited_fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    assert len({p for (p,) in prints.values()}) == len(prints)


def plain_verdict(url):
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow",
             ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.translate(LOWER)
    fits = [(len(h + p), h + p, v) for (h, p), v in rules.items()
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_url_verdicts_equal_plain_rules(spark, tmp_path):
    urls = [None, "", "no scheme", "http://", "http://Example.COM/en/a?x#y", "http://www.example.com/en/", "a://b.com",
            "http://b.com/", "http://shop.example.com/en/x", "https://x.net/es/1", "https://x.net/es", "http://net/fr/",
            "http://xnet/fr/", "http://a.www.example.com/en/?q=http://b.net/es/", "http://x.org#/en/", "http://x.net?/es/",
            "http://notexample.com/en/", "http://x.com/" + "long/" * 5000]
    pages = spark.createDataFrame(list(enumerate(urls + urls)), "page_id long, url string")
    root = store(spark, tmp_path / "tables", pages=pages)
    got = rows_by_id(queries.run_url_verdicts(spark, root))
    assert set(got) == set(range(2 * len(urls)))
    for i, (host, path, rule, verdict, _) in got.items():
        want = plain_verdict((urls + urls)[i])
        assert (host, path, rule) == want[:3]
        assert verdict == want[3] if rule else verdict in ("allow", "block")


def test_page_texts_of_made_up_articles(spark, tmp_path):
    def page(i):
        return (f"<html><head><style>p {{}}</style><title>t{i}</title></head><body><nav><a href='/'>Home</a></nav><article>"
                f"<h1>Title {i}</h1><p>Tom &amp; Ann  went\n to <b>place</b> {i}.</p><p>They came back on day {i * 7}.</p>"
                f"</article><footer>All rights reserved</footer><script>var x = {i};</script></body></html>")

    rows = [(i, f"http://h{i % 2}.org/{i}", page(i)) for i in range(12)] + [(12, None, None), (13, "http://x.org", "")]
    root = store(spark, tmp_path / "tables", pages=spark.createDataFrame(rows, "page_id long, url string, html string"))
    want = {}
    for i, url, html in rows:
        text = f"Title {i} Tom & Ann went to place {i}. They came back on day {i * 7}." if html else ""
        want[i] = (url, text, len(text))
    assert rows_by_id(queries.run_page_texts(spark, root)) == want


def test_toxicity_scores_of_held_out_documents(spark, tmp_path):
    # Made-up insults and threats, for the test only.
    toxic = ["you are a stupid idiot , report {}", "i will kill you on day {}", "shut up you worthless idiot {}"]
    clean = ["the harbour opened on day {}", "a recipe for {} loaves of bread", "we walked {} miles along the river"]
    texts = [(i, (toxic if i % 2 else clean)[i % 3].format(i), i % 2) for i in range(400)] + [(400, None, 0), (401, "", None)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(t[0], 1, t[2]) for t in texts], "doc_id long, quality int, toxic int")
    root = store(spark, tmp_path / "tables", documents=docs, labels=labels)
    got = rows_by_id(queries.run_toxicity_scores(spark, root))
    assert set(got) == {t[0] for t in texts}
    for i, _, toxic_label in texts:
        held_out, score, predicted = got[i]
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= score <= 1 and not math.isnan(score) and predicted == (score >= 0.5)
        assert predicted == (toxic_label or 0)
