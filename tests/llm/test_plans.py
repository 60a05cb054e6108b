"""Tests for the predefined queries, run against the sample tables."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardrisk.llm import bpe, plans, plans_sql
from tests.llm.support import collect_by_id, get_covered_words
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def sample(spark, medium_dir):
    return collect_by_id(plans.read(spark, medium_dir, "documents"))


@pytest.mark.parametrize(
    "plan, sql",
    [
        (plans.url_verdicts, plans_sql.URL_VERDICTS),
        (plans.benchmark_contamination, plans_sql.BENCHMARK_CONTAMINATION),
        (plans.exact_repeats, plans_sql.EXACT_REPEATS),
        (plans.jaccard_classes, plans_sql.JACCARD_CLASSES),
    ],
    ids=["urls", "contamination", "repeats", "jaccard"],
)
def test_exact_plans_match_reference_sql(spark, medium_dir, plan, sql):
    assert_matches_sql(plan(spark, medium_dir), sql, medium_dir)


def test_shards_are_balanced_and_colocate_duplicates(spark, medium_dir, sample):
    actual = collect_by_id(plans.balanced_shards(spark, medium_dir))
    shard_sizes = Counter()
    for doc_id, document in sample.items():
        text_bytes = document.text.encode()
        assert (actual[doc_id].size, actual[doc_id].text_crc32) == (
            len(text_bytes) + 1,
            crc32(text_bytes),
        )
        shard_sizes[actual[doc_id].shard] += actual[doc_id].size
    assert (
        sorted(shard_sizes) == [*range(16)]
        and max(shard_sizes.values()) < 1.05 * shard_sizes.total() / 16
    )
    text_shard_pairs = {
        (document.text, actual[doc_id].shard) for doc_id, document in sample.items()
    }
    assert len(text_shard_pairs) == len(dict(text_shard_pairs))


def test_token_digests_match_tokenizers_library(spark, medium_dir, sample):
    tokenizer = Tokenizer.from_file(bpe.get_tokenizer_path())
    actual = collect_by_id(plans.token_digests(spark, medium_dir))
    for doc_id, document in sample.items():
        ids = tokenizer.encode(document.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert tuple(actual[doc_id]) == (
            doc_id,
            len(ids),
            *(sha256(t.encode()).hexdigest() for t in texts),
        )


def test_language_accuracy_on_held_out_documents(spark, medium_dir, sample):
    predictions = collect_by_id(plans.document_languages(spark, medium_dir))
    held_out_ids = [n for n in sample if crc32(str(n).encode()) % 5 == 0]
    assert sorted(held_out_ids) == sorted(
        n for n, row in predictions.items() if row.held_out
    )
    assert (
        np.mean([predictions[n].lang_pred == sample[n].lang for n in held_out_ids])
        >= 0.95
    )


def test_similar_passages_include_exact_duplicates(spark, medium_dir):
    exact = get_covered_words(plans.exact_repeats(spark, medium_dir).collect())
    similar = get_covered_words(plans.similar_passages(spark, medium_dir).collect())
    assert len(exact & similar) >= 0.995 * len(exact) > 0


def test_embedding_link_counts_match_brute_force(spark, medium_dir):
    rows = plans.read(spark, medium_dir, "embeddings").collect()
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    actual = collect_by_id(plans.embedding_classes(spark, medium_dir), "vec_id")
    assert [actual[n].n_links for n in ids] == expected.tolist()
