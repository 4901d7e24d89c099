"""The stages of the corpus pipeline on made-up documents, one after the other."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.tables import store

DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, private string, matches string, "
             "score double, fingerprint long, component_id long, token_ids string")


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(n))


def made_up_corpus():
    """``{kind: {doc_id: text}}``; threats, cards and addresses are invented for the test."""
    copied, edge = prose(1, 400), prose(2)
    passage = prose(3, 60)
    kinds = {
        "clean": [prose(s) for s in range(10, 60)] + [prose(99, 5000), "The nurse said the cut may hurt a little."],
        "toxic": [f"{prose(s, 6)}. I will kill you, you stupid idiot. You worthless scum." for s in range(100, 140)],
        "copies": [copied] * 6 + [f"{copied} {edge.split()[0]}"],
        "benchmark": [f"{prose(200)} {passage} {prose(201)}", passage.upper()],
        "personal": [f"{prose(300)} write to jane.roe@example.org or pay with 4111 1111 1111 1111 {prose(301)}"],
        "empty": [None, None, ""],
    }
    ids = iter(range(10 ** 6))
    return {kind: {next(ids): t for t in texts} for kind, texts in kinds.items()}, passage


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    kinds, passage = made_up_corpus()
    rows = [(i, t, "en", None, None if t is None else len(t), "old", "old", 0.1, 1, 2, "old")
            for texts in kinds.values() for i, t in texts.items()]
    labels = [(i, 1, int(kind == "toxic")) for kind, texts in kinds.items() for i in texts]
    root = store(spark, tmp_path_factory.mktemp("pipeline") / "tables",
                 documents=spark.createDataFrame(rows, DOCUMENTS).repartition(4),
                 labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
                 benchmark=spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string"))
    return root, kinds


def test_every_stage_acts_on_what_the_one_before_kept(spark, stored):
    root, kinds = stored
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).checkpoint()
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert len(kept[name]) == docs.count()
        if name != "bpe_tokens":
            assert docs.dtypes == columns
    everything = {i for texts in kinds.values() for i in texts}
    assert set(kept["toxicity"]) == everything - set(kinds["toxic"])
    one_each = [set(kinds["copies"]), set(kinds["empty"])]
    unique = set(kept["near_duplicates"])
    assert all(len(unique & group) == 1 for group in one_each)
    assert unique | set.union(*one_each) == set(kept["toxicity"])
    assert set(kept["benchmark_decontamination"]) == unique - set(kinds["benchmark"])
    (card_doc, before), = kinds["personal"].items()
    after = kept["personal_data"][card_doc]
    assert "jane.roe@example.org" not in after.text and "4111 1111 1111 1111" not in after.text
    assert after.text.startswith(prose(300)) and after.text.endswith(prose(301)) and after.n_chars == len(after.text)
    assert all(kept["personal_data"][i].text == t for i, t in kinds["clean"].items())
    assert set(kept["bpe_tokens"]) == set(kept["personal_data"]) == set(kept["benchmark_decontamination"])
    assert all(r.n_tokens == len(r.token_ids) for r in kept["bpe_tokens"].values())


def test_whole_run_and_empty_tables(spark, stored, tmp_path):
    root, kinds = stored
    result = corpus_pipeline.run(spark, root)
    found = {r.doc_id for r in result.select("doc_id").collect()}
    assert set(kinds["clean"]) <= found and not found & set(kinds["toxic"])
    none = F.lit(False)
    tables = {name: spark.read.parquet(f"{root}/{name}.parquet").where(none) for name in ("documents", "labels", "benchmark")}
    assert corpus_pipeline.run(spark, store(spark, tmp_path / "tables", **tables)).count() == 0
