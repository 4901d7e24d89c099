"""Quality measurements against plain counts, and policies against their rules."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.tables import documents, made_up_texts, store
from tripmart.llm.quality import LATEST_POLICY, POLICIES, ablations, passes, quality_ledger
from tripmart.llm.queries import run_quality_ledger

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_measurements_equal_plain_counts(spark, tmp_path):
    docs, rows = documents(spark)
    got = run_quality_ledger(spark, store(spark, tmp_path, documents=docs)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {row[0]: plain_measures(row[1]) for row in rows}
    assert not any(r.kept and r.base_failed for r in got)


def test_clean_texts_pass_and_junk_fails(spark):
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    texts = [clean, clean + "\n" + clean.upper(), "menu | home | " * 3 + clean.replace(" ", " | "), "12 34 56 " * 3 + "7 " * 30,
             "\n".join(f"{w} $$$" for w in clean.split())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = {r.id: r.kept for r in quality_ledger(docs).select("id", passes(F.col("failed")).alias("kept")).collect()}
    assert kept == {0: True, 1: True, 2: False, 3: False, 4: False}


def test_ablations_equal_policies_applied_without_the_rule(spark):
    ledger = quality_ledger(spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id int, text string")).cache()
    rows = {(r.policy, r.rule): r for r in ablations(ledger).collect()}
    assert set(rows) == {(policy, rule) for policy, names in POLICIES.items() for rule in names}
    for policy in POLICIES:
        dropped = ledger.where(~passes(F.col("failed"), policy)).count()
        assert {r.dropped for (p, _), r in rows.items() if p == policy} == {dropped}
    alone = rows[LATEST_POLICY, "few_words"].dropped_by_rule_alone
    assert alone == ledger.where(F.col("failed") == 1).count() > 0
    assert ablations(ledger.limit(0)).count() == 0
