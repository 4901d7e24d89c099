"""The corpus operators applied to the whole tables of a warehouse folder.

Every function takes ``(spark, root)`` and returns one row per document or
page of the table it reads, whatever the text.  Long outputs are reduced to
counts and digests, so results can be compared without storing texts twice.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bpe import bpe_decode, bpe_encode
from tripmart.llm.decontaminate import find_benchmark_matches
from tripmart.llm.manifest import dataset_proofs, fold_proof, proof_digest, row_digest
from tripmart.llm.merkle import leaves, likeness, root as root_hash, with_next_document, written
from tripmart.llm.packed import read_packed, write_packed
from tripmart.llm.pii import pseudonymize
from tripmart.llm.quality import BASE_POLICY, passes, quality_ledger
from tripmart.llm.simhash import near_duplicate_groups
from tripmart.llm.tokencount import count_tokens
from tripmart.llm.toxicity import fit_toxicity, labelled_sample, toxicity_score
from tripmart.llm.urlfilter import JUNK_RULES, filter_urls, site_rule
from tripmart.llm.whitening import whiten
from tripmart.llm.wrappers import extract_text
from tripmart.session import checkpoint_root, fresh_location
from tripmart.sources.tables import TripTables

#: One document in this many (by a checksum of its id) is kept out of training.
HELD_OUT_FOLDS = 5
#: Stands in for a secret; set CORPUS_PSEUDONYM_KEY where pseudonyms must not be recomputable.
DEFAULT_KEY = "corpus"
#: Every third document, by a checksum of its id, is checked against a copy with changed letters.
TAMPERED_FOLDS = 3
#: Id stored after every document's tokens.
END_ID = 2
#: Hosts and paths decided by name; where several fit, the longest does.
SITE_RULES = [site_rule(verdict, site) for verdict, site in (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
    ("block", "net/fr/"))]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return TripTables(spark, root).table(name)


def word_tokenizer() -> str:
    """Path of the word-end BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pseudonym_key() -> str:
    return os.environ.get("CORPUS_PSEUDONYM_KEY", DEFAULT_KEY)


def first_fold(folds: int, id_col: str = "doc_id") -> Column:
    """Whether a document falls into the first of so many folds by its id; documents without an id do not."""
    fold = F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))
    return F.coalesce(fold == 0, F.lit(False))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept for testing; documents without an id are not."""
    return first_fold(HELD_OUT_FOLDS, id_col)


def run_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = table(spark, root, "documents")
    ids = docs.select("doc_id", bpe_encode(spark, "text", word_tokenizer()).alias("ids"))
    decoded = ids.withColumn("decoded", bpe_decode("ids", word_tokenizer()))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def run_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def run_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark_matches(docs, table(spark, root, "benchmark")).select("doc_id", "matches.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out documents' labels."""
    checkpoint_root(spark)
    docs = table(spark, root, "documents")
    model = fit_toxicity(labelled_sample(docs, table(spark, root, "labels").where(~held_out())))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with personal data replaced by pseudonyms."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key())


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL is allowed; ``pattern`` names the word rule where no site rule decides."""
    judged = filter_urls(table(spark, root, "pages").select("page_id", "url"), SITE_RULES + JUNK_RULES)
    by_site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict",
                         F.when(~by_site, F.col("rule")).alias("pattern"))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of greedy word pieces of every document."""
    return table(spark, root, "documents").select("doc_id", count_tokens(spark, "text", byte_tokenizer())
                                                  .alias("n_tokens"))


def run_packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from packed token files."""
    path = fresh_location(spark, "tokens")
    write_packed(table(spark, root, "documents"), path, byte_tokenizer(), END_ID)
    return read_packed(spark, path)


def run_merkle_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version whose second half is the next document's beginning."""
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(docs.withColumn("leaves", leaves(F.col("text"))), "doc_id", ["text", "leaves"])
    n_chars = F.length("text")
    changed = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - changed), F.substring("next_text", F.lit(1), changed))
    both = (pairs.withColumn("edited", edited).withColumn("edited_leaves", leaves(F.col("edited"))))
    return both.select(
        "doc_id", n_chars.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        written(root_hash(F.col("text")), F.col("leaves")).alias("fingerprint"),
        written(root_hash(F.col("edited")), F.col("edited_leaves")).alias("edited_fingerprint"),
        likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"))


def run_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    texts = extract_text(table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def run_whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's coordinates along the leading principal components, with unit variance each."""
    rows, model = whiten(table(spark, root, "embeddings"))
    explained = F.array(*[F.lit(e) for e in (model.explained if model else [])]).cast("array<double>")
    return (rows.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"),
                    F.lit(model.n if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error if model else 0.0).alias("identity_error")))


def run_quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements, failure bits and verdict of every document."""
    ledger = quality_ledger(table(spark, root, "documents"))
    counts = [F.col(f"measured.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                     "n_repeat_words")]
    return ledger.select(F.col("id").alias("doc_id"), *counts, (~passes(F.col("failed"), BASE_POLICY)).alias("base_failed"),
                         passes(F.col("failed")).alias("kept"), "failed")


def run_dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf, proof and root in the corpus manifest, checked against copies with changed letters."""
    docs = table(spark, root, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = F.when(first_fold(TAMPERED_FOLDS), row_digest([*others, lowered]))
    proofs = dataset_proofs(docs, F.col("doc_id"), F.col("lang"), row_digest([*others, F.col("text")]), received)
    folded = fold_proof(F.coalesce("claimed", "leaf"), F.col("proof"))
    return (proofs.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root",
                          proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
