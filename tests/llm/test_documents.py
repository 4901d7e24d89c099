"""Near duplicates, benchmark text, toxicity, personal data and fingerprints on small made-up documents."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tripmart.llm.decontaminate import drop_contaminated, find_benchmark_matches, text_words
from tripmart.llm.merkle import edited_paragraphs, leaves, likeness, root, with_next_document
from tripmart.llm.pii import luhn_sum, pseudonymize
from tripmart.llm.simhash import close_pairs, drop_near_duplicates, near_duplicate_groups, text_fingerprint
from tripmart.llm.toxicity import FEATURES, ToxicityModel, clause_hits, fit_toxicity, toxicity_score

RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("abcdefgh", k=RNG.randint(2, 6))) for _ in range(300)]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def frame(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "kept") for i, t in zip(ids or range(len(texts)), texts)],
                                 "doc_id long, text string, fingerprint string")


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_plain_count():
    for text in ["", " ", "One", "a b", "A  b\tC d e", prose(200), "Ünï " * 9]:
        assert text_fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


def test_close_pairs_equal_all_pairs(spark):
    base = [RNG.getrandbits(64) for _ in range(40)]
    prints = {(b ^ sum(1 << k for k in RNG.sample(range(64), RNG.randint(0, 5)))) for b in base for _ in range(6)}
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    got = {(r.src, r.dst) for r in close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a > b and ((a ^ b) % 2 ** 64).bit_count() <= 3}


@pytest.mark.parametrize("bits", [0, 1, 5, 8])
def test_close_pairs_at_any_distance_without_comparing_all(spark, bits):
    base = [RNG.getrandbits(63) for _ in range(12)]
    prints = {b ^ sum(1 << k for k in RNG.sample(range(63), RNG.randint(0, 9))) for b in base for _ in range(5)}
    got = {tuple(r) for r in close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), bits).collect()}
    assert got == {(a, b) for a in prints for b in prints if a > b and (a ^ b).bit_count() <= bits}


def test_one_row_of_each_group_stays(spark):
    long = prose(3000)
    texts = [long, long, long + " end", prose(300), None, "", " ", prose(300), prose(200)]
    docs = frame(spark, texts, [7, 3, 3, 4, 9, None, 8, 4, None])
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == len(texts)
    assert {r.component_id for r in groups if r.doc_id == 7} == {3}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [
        (False, 3), (False, 4), (False, 4), (False, 8), (True, 0)]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    assert drop_near_duplicates(frame(spark, [long, long], [1, 1])).count() == 1


def plain_hits(text, items, window):
    words, hit, found = text_words(text), set(), set()
    for item, item_text in items:
        own = text_words(item_text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            key = own[i:i + window]
            for at in range(len(words) - len(key) + 1):
                if words[at:at + len(key)] == key:
                    hit.update(range(at, at + len(key)))
                    found.add(item)
    return len(words), len(hit), sorted(found - {None})


@pytest.mark.parametrize("block_chars", [10 ** 6, 50])
def test_benchmark_matches_equal_plain_search(spark, block_chars):
    items = [("a", prose(30)), ("b", prose(12)), ("b", prose(4)), ("c", VOCABULARY[0]), (None, prose(15)), ("d", None),
             ("e", " ")]
    texts = [None, "", prose(50), prose(20) + " " + items[0][1].upper() + ", " + prose(5), items[1][1],
             " ".join(items[0][1].split()[:9]), items[2][1] + "." + items[4][1], items[0][1] * 2]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_matches(frame(spark, texts), benchmark, block_chars=block_chars).collect()
    for r in found:
        assert (r.matches.n_words, r.matches.n_hit, r.matches["items"]) == plain_hits(r.text or "", items, 10)
        assert sum(s.length for s in r.matches.spans) == r.matches.n_hit
    clean = drop_contaminated(frame(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in found if r.matches.n_hit == 0}


def test_toxicity_learns_stems_and_softens_negated_clauses(spark):
    # "zorg" is an invented insult that only labelled texts reveal.
    rows = [(prose(30) + f". You zorg{RNG.choice('abcdefgh')} {RNG.choice(VOCABULARY)}. " + prose(5), 1)
            for _ in range(40)] + [(prose(40), 0) for _ in range(160)] + [(None, 0), ("", 0)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert any(s.startswith("zorg") or "zorg".startswith(s) for s in model.stems)
    docs = frame(spark, ["you zorgax", prose(50), None, "", "x" * 50_000])
    scores = [r[0] for r in docs.select(toxicity_score(model, "text")).collect()]
    assert scores[0] >= 0.5 > max(scores[1:])
    untrained = ToxicityModel([], list(FEATURES.values()))
    assert untrained.score("you are not an idiot") < untrained.score("you are an idiot")


def test_threats_need_somebody_they_are_aimed_at():
    # Made-up sentences; only some of them threaten anybody.
    score = ToxicityModel([], list(FEATURES.values())).score
    harmless = ["Tools that kill processes. " * 10, "Kill the job. Then kill it again; it may hurt speed. They kill jobs.",
                "A stupid mistake was made. " * 12 + "A clean sentence follows here. " * 300]
    assert all(score(text) < 0.5 for text in harmless)
    assert all(score(text) > 0.5 for text in ("I will kill you", "ich werde dich töten", "te voy a matar"))
    assert score("he said he will kill you") < score("i will kill you")


def test_clause_machines_equal_plain_rules():
    words = ["insult", "threat", "target", "object", "negation", "report", "other"]

    def plain(clause):
        found = []
        for i, word in enumerate(clause):
            before, after = clause[:i], clause[i + 1:]
            if word in ("insult", "threat"):
                named = {"target", "object"}
                aimed = (named & {*before, *after} if word == "insult"
                         else "object" in before[-3:] or named & set(after[:2]))
                marks = [m for m, on in (("negated", "negation" in before[-3:]), ("reported", "report" in before),
                                         ("aimed", aimed)) if on]
                if word == "insult" or aimed:
                    found.append([word, *marks])
        return found

    for _ in range(3000):
        clause = RNG.choices(words, k=RNG.randint(0, 9))
        assert clause_hits(clause) == plain(clause), clause


def test_pseudonyms_keep_formats_and_links(spark):
    # All personal data here is made up for the test.
    text = ("a.b@x.example.com 4041894974608795 and 4041-8949-7460-8795, +1 (858) 555-7280, 42.144.35.254; "
            "1984-02-29, 123-45-6789, DE89370400440532013000.")
    same = ["Version 4.0 of 1234567890123456, 2023-02-30 and 1.2.3.4.5", "", None]
    out = pseudonymize(frame(spark, [text, "card 4041894974608795", *same]), "key").orderBy("doc_id").collect()
    assert [r.text for r in out[2:]] == same and [r.n_private for r in out] == [8, 1, 0, 0, 0]
    _, card, _, grouped, *_ = out[0].text.replace(",", "").split()
    assert grouped.replace("-", "") == card == out[1].text.split()[1] != "4041894974608795"
    assert spark.range(1).select(luhn_sum(F.lit(card))).first()[0] % 10 == 0
    for old in text.replace(",", "").replace(";", "").rstrip(".").split():
        assert old in ("and", "+1") or old not in out[0].text


def test_numbers_beside_others_are_replaced(spark):
    # All personal data here is made up for the test.
    card, grouped, account = "4041894974608795", "4041 8949 7460 8795", "AT611904300234573201"
    texts = {f"{card} 12/27": 1, f"{grouped} 123": 1, f"0427 {grouped}": 1, f"12 {card} 3rd": 1,
             f"{card} {grouped} 99 {card}": 3, f"{card} 1984-02-29": 2, f"{account} EUR": 1,
             "AT61 1904 3002 3457 3201 PAID NOW": 1, "1 2 3 " * 5_000: 0}
    for r in pseudonymize(frame(spark, list(texts)), "key").orderBy("doc_id").collect():
        old = list(texts)[r.doc_id]
        assert r.n_private == texts[old] and len(r.text) == len(old)
        assert not any(v in r.text for v in (card, grouped, account, "1904 3002", "1984"))
        assert [c for c in r.text if not c.isdigit()] == [c for c in old if not c.isdigit()]
    kept = pseudonymize(frame(spark, [f"{card} 12/27", f"{account} EUR"]), "key").orderBy("doc_id").collect()
    assert kept[0].text.endswith(" 12/27") and kept[1].text.endswith(" EUR")


def test_phone_number_keeps_its_link_without_the_country_code(spark):
    # Made-up numbers.
    out = pseudonymize(frame(spark, ["+1 858 555 7280", "858-555-7280"]), "key").orderBy("doc_id").collect()
    digits = ["".join(c for c in r.text if c.isdigit()) for r in out]
    assert digits[0] == "1" + digits[1] and digits[1] != "8585557280"


def test_columns_named_like_working_columns_survive(spark):
    names = ["copies", "keep_id", "keep_content", "private_values", "_copies", "matches"]
    docs = frame(spark, ["a b c d", "a b c d", "mail a.b@x.example.com", None]).withColumns({n: F.lit(n) for n in names})
    for out in (drop_near_duplicates(docs), pseudonymize(docs, "key")):
        assert {tuple(r[n] for n in names) for r in out.collect()} == {tuple(names)}


def test_merkle_root_and_branches(spark):
    old = "one two\nthree\n\nfour five six\nseven"
    row = spark.createDataFrame([(old, old.replace("five", "5"), old, None)], "a string, b string, c string, d string")
    a, b, c = (F.col(x) for x in "abc")
    got = row.select((root(a) == root(c)).alias("same"), (root(a) == root(b)).alias("edited"),
                     likeness(leaves(a), leaves(c)).alias("one"),
                     likeness(leaves(a), leaves(b)).alias("less")).first()
    assert (got.same, got.edited, got.one) == (True, False, 1.0) and 0 < got.less < 1


def test_edits_are_found_by_what_changed_not_by_place(spark):
    old = "one two\nthree\n\nfour five six\nseven"
    versions = {
        "edited": (old.replace("five", "5"), {("old", 1, 0), ("new", 1, 0)}),
        "equal": (old, set()),
        "on top": ("zero\n" + old, {("new", 0, 0)}),
        "section on top": ("zero\n\n" + old, {("new", 0, 0)}),
        "repeated": (old + "\nseven", {("new", 1, 2)}),
        "removed": ("one two\n\nfour five six\nseven", {("old", 0, 1)}),
        "gone": (None, {("old", 0, 0), ("old", 0, 1), ("old", 1, 0), ("old", 1, 1), ("new", 0, 0)}),
    }
    docs = spark.createDataFrame([(k, old, new) for k, (new, _) in versions.items()], "id string, hash string, new string")
    found = {k: set() for k in versions}
    for r in edited_paragraphs(docs, "id", "hash", "new").collect():
        found[r.id].add((r.version, r.section, r.paragraph))
    assert found == {k: want for k, (_, want) in versions.items()}


def test_likeness_survives_an_inserted_word(spark):
    words = [f"{w}{i}" for i, w in enumerate(RNG.choices(VOCABULARY, k=600))]
    texts = [" ".join(words), " ".join(["added", *words]), " ".join(words[:300] + words[301:]), " ".join(words[::-1])]
    row = spark.createDataFrame([texts], "a string, b string, c string, d string")
    near = row.select(*(likeness(leaves(F.col("a")), leaves(F.col(x))) for x in "bcd")).first()
    assert min(near[:2]) > 0.95 and near[2] < 0.5


def test_next_document_over_many_ranges(spark):
    ids = RNG.sample(range(10 ** 6), 5_000)
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids] + [(None, "none")], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    want = dict(zip([f"t{i}" for i in order] + ["none"], [f"t{i}" for i in order[1:]] + ["none", f"t{order[0]}"]))
    assert {r.text: r.next_text for r in with_next_document(docs, "doc_id", ["text"]).collect()} == want
    assert with_next_document(docs.limit(0), "doc_id", ["text"]).count() == 0
    alone = with_next_document(docs.where("text = 'none'"), "doc_id", ["text"]).first()
    assert alone.next_text == "none"
