"""Predefined ``(spark, data_dir)`` queries that each run one operator over a full input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    unhex,
)

from cardrisk.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    passage_dedup,
    sharding,
    suffix_dedup,
    url_filter,
)
from cardrisk.llm.corpus import checkpoint

NUM_SHARDS = 16
NUM_FOLDS = 5

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts together."""
    text = coalesce("text", lit(""))
    doc_sizes = read(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    # Checkpoint because the sort samples its input, which would read and hash every text twice.
    return sharding.assign_shards(
        checkpoint(doc_sizes), NUM_SHARDS, "digest", "size", "doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read(spark, data_dir, "documents")
    return bpe.encode(documents, bpe.get_tokenizer_path(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _digest(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(read(spark, data_dir, "pages"), rules)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination_df = decontamination.contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    documents = read(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    return language_id.identify_languages(
        documents, language_id.train(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("spans").cast("long").alias("n_spans"),
    )


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of at least 50 words that appear verbatim in an earlier document."""
    return suffix_dedup.find_repeated_spans(read(spark, data_dir, "documents"))


def similar_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact or near duplicates of passages of at least 50 words from earlier documents."""
    return passage_dedup.find_similar_passages(read(spark, data_dir, "documents"))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings within each label at cosine similarity 0.98 and flag the ones to keep."""
    return embedding_dedup.near_duplicate_clusters(read(spark, data_dir, "embeddings"))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents and count their links at Jaccard similarity 0.8 over five-word shingles."""
    return jaccard_join.similarity_classes(read(spark, data_dir, "documents"))


def _digest(values: Column, separator: str) -> Column:
    return sha2(array_join(values, separator), 256)
