"""Merge spans of repeated words and remove them from their documents.

A span is the zero-based, half-open word range ``[start_word, end_word)`` of a ``doc_id``.
Words are separated by ASCII whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from cardrisk.llm.corpus import bind_once, unused_column_name

SPAN_SCHEMA = "doc_id long, start_word int, end_word int, source_doc_id long"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans, keeping the lowest ``source_doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start_word") > prev_max_end)
        .withColumn("number", count_if("opens").over(doc_window))
        .groupBy("doc_id", "number")
        .agg(
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
            F.min("source_doc_id").alias("source_doc_id"),
        )
        .drop("number")
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the words in the merged ``spans``, and their trailing whitespace, from each document.

    Documents with no remaining words are dropped. All other text, all other columns and documents
    without a span are unchanged.
    """
    spans_col_name = unused_column_name(documents, "cuts")
    doc_spans = col(spans_col_name)
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start_word", "end_word"))).alias(spans_col_name)
    )

    def concat_remaining_words(words: Column) -> Column:
        starts = array_prepend(doc_spans.end_word, 0)
        ends = array_append(doc_spans.start_word, size(words))
        slices = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(slices), "")

    cleaned_text = bind_once(
        regexp_extract_all("text", lit(r"\s*+\S++\s*+"), 0), concat_remaining_words
    )
    # A fully removed text becomes an empty array, not an empty string, so explode drops its row.
    texts = when(doc_spans.isNull(), array("text")).otherwise(
        array_remove(array(cleaned_text), "")
    )
    joined = documents.join(spans_by_doc, "doc_id", "left").withColumn(
        "text", explode(texts)
    )
    return joined.to(documents.schema.toNullable())
