"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, so their Parquet output is itself a valid corpus.
From the second stage on, rows with a null ``doc_id`` are dropped and duplicate ids are collapsed
into one document with the maximum ``text`` value. Empty input produces empty output.

Stages that send text to Python cap the Arrow batch size unless the session already sets a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from cardrisk.llm import bpe, decontamination, jaccard_join, language_id, passage_dedup
from cardrisk.llm.corpus import limit_arrow_batches
from cardrisk.llm.plans import read
from cardrisk.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one or more of the languages labelled in ``lang``.

    Texts that are null, contain no letters, are too ambiguous or match no known language are
    dropped. If no row is labelled, there is no training data, so every text with a letter is kept.
    """
    limit_arrow_batches(spark)
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return language_id.filter_by_language(docs, model)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are all kept."""
    limit_arrow_batches(spark)
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a lower id, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and short texts are left unchanged.
    """
    limit_arrow_batches(spark)
    deduped_df = passage_dedup.remove_similar_passages(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(deduped_df.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing ten consecutive words with a ``benchmark`` item. Null texts are kept."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens``. Null text has no tokens."""
    limit_arrow_batches(spark)
    encoded_df = bpe.encode(docs, bpe.get_tokenizer_path(), with_decoded=True)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the shared scratch directory and read back, and its
    intermediate tables are released before the next stage starts.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
