"""Prepares a text corpus for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents the one
before it kept.  :func:`run` writes every stage's result as Parquet and reads
it back as the next one's documents, so a lost executor costs at most one
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bpe import bpe_decode, bpe_encode
from tripmart.llm.columns import free_names
from tripmart.llm.decontaminate import drop_contaminated
from tripmart.llm.pii import pseudonymize
from tripmart.llm.queries import held_out, pseudonym_key, table, word_tokenizer
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.toxicity import fit_toxicity, labelled_sample, toxicity_score
from tripmart.session import checkpoint_root, fresh_location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below 0.5; the model learns from labelled documents outside the held-out fold."""
    checkpoint_root(spark)
    model = fit_toxicity(labelled_sample(docs, table(spark, sf_dir, "labels").where(~held_out())))
    return docs.where(toxicity_score(model, "text") < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; ``n_chars`` follows a changed text."""
    private, = free_names(docs, "private")
    clean = pseudonymize(docs, pseudonym_key(), count_col=private)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.col(private) > 0, length).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the digest of what they decode to."""
    ids = docs.select("doc_id", bpe_encode(spark, "text", word_tokenizer()).alias("token_ids"))
    return (ids.withColumn("decoded", bpe_decode("token_ids", word_tokenizer()))
            .select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids",
                    F.sha2("decoded", 256).alias("decoded_sha256")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_decontamination", drop_benchmark_text),
    ("personal_data", replace_personal_data),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's stored result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
