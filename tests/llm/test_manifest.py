"""The corpus manifest against a tree built level by level in plain Python."""

import hashlib
import string
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.tables import documents, store
from tripmart.llm.manifest import BLOCK, dataset_proofs, fold_proof, row_digest
from tripmart.llm.queries import run_dataset_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """The top of a tree over ``nodes``, and every node's siblings by level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for j in range(len(run)):
                for leaf in under[start + j]:
                    proofs[leaf].append((run[:j], run[j + 1:]))
            parents.append(sha("".join(run)))
            above.append([leaf for leaves in under[start:start + 8] for leaf in leaves])
        nodes, under = parents, above
    return nodes[0], proofs


def plain_manifest(rows):
    groups = {}
    for doc_id, text, lang, source, n_chars, *_ in sorted(rows, key=lambda r: r[0]):
        def leaf(t):
            return sha("".join(map(field, (doc_id, source, lang, n_chars, t))))

        lower = text and text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
        received = leaf(lower) if zlib.crc32(str(doc_id).encode()) % 3 == 0 else leaf(text)
        groups.setdefault(lang, []).append((doc_id, leaf(text), received))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [plain_tree([leaf for _, leaf, _ in groups[lang]]) for lang in langs]
    root, upper = plain_tree([top for top, _ in trees])
    out = {}
    for lang, (subroot, proofs), above in zip(langs, trees, upper):
        for (doc_id, leaf, received), own in zip(groups[lang], proofs):
            steps, folded = own + above, received
            for before, after in steps:
                folded = sha("".join([*before, folded, *after]))
            siblings = sha("".join("".join(before + after) for before, after in steps))
            out[doc_id] = (leaf, subroot, root, siblings, folded, folded == root)
    return out


@pytest.mark.parametrize("n", [1, 9, 57, 2 * BLOCK + 70])
def test_manifest_equals_plain_tree(spark, tmp_path, n):
    docs, rows = documents(spark, n)
    got = run_dataset_manifest(spark, store(spark, tmp_path, documents=docs)).collect()
    assert len(got) == n
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_manifest(rows)


def test_empty_table_and_repeated_rows(spark):
    docs, rows = documents(spark, 3)
    twice = docs.union(docs)

    def proofs(df):
        return dataset_proofs(df, F.col("doc_id"), F.col("lang"), row_digest([F.col("doc_id"), F.col("text")]))

    assert proofs(docs.limit(0)).count() == 0
    repeated = proofs(twice).withColumn("up", fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert len(repeated) == 6 and {r.up for r in repeated} == {repeated[0].root}
    assert repeated[0].root != proofs(docs).first().root
