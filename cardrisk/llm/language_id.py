"""Span-level language identification.

A word's script narrows its candidates to the languages written in that script. Each word is scored
by naive Bayes over its character unigrams and trigrams, and Viterbi decoding finds the best label
sequence, with a penalty for every language switch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)

from cardrisk.functions.literals import array_literal
from cardrisk.llm.arrays import (
    to_list_array,
    split_batches_by_bytes,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    run_lengths,
    to_utf8_bytes,
)
from cardrisk.llm.corpus import select_id_and_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode blocks by script. Letters outside them share a single catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF)],
}
_NO_SCRIPT = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1

_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_BATCH_BYTES = 3 << 20
_SCORES_PER_BATCH = 16 << 20
# Training and filtering share their workers with other steps, so they process a batch in chunks.
_CHUNKS_PER_BATCH = 6
# Minimum share of a language's words that must be in a script for it to count as using that script.
_MIN_SCRIPT_SHARE = 0.01
# Maximum penalty that one word can contribute to a language that uses its script, in nats.
_WORD_EVIDENCE = 6.0
# Weight of the all-language background distribution when smoothing a language's features.
_SMOOTHING = 0.01
# Excess surprisal over a language's typical text allowed without penalty, in nats per letter.
_SURPRISAL_TOLERANCE = 4.0

_LABEL_SCHEMA = (
    "lang string, score double, spans array<struct<start long, end long, lang string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed features, and the scripts each language uses.

    ``typical`` is the expected log-probability per letter of unseen text in each language. The
    model takes half a megabyte per language, regardless of the training set size.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    scripts: np.ndarray
    typical: np.ndarray


def train(labelled: DataFrame, documents_per_language: int = 5_000) -> LanguageModel:
    """Train a model on ``text`` and ``lang``. Rows where either is null are ignored.

    A language with more than ``documents_per_language`` rows is downsampled to about that many
    whole texts by a hash of ``doc_id``. More than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    examples = labelled.select(
        "doc_id", col("text").cast("string"), col("lang").cast("string")
    )
    examples = examples.dropna(subset=["text", "lang"])
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(doc_counts)
    counts = np.zeros((len(languages), _NUM_FEATURES + _OTHER_SCRIPT + 1))
    if languages:
        lang_idx = array_position(lit(list(languages)), col("lang")).cast("int") - 1
        doc_count = get(array_literal(doc_counts.values(), "bigint"), lang_idx)
        totals = (
            examples.filter(
                pmod(xxhash64("doc_id"), doc_count) < documents_per_language
            )
            .select(lang_idx.cast("long").alias("lang"), "text")
            .mapInArrow(_count_features, "lang long, feature long, n long")
            .groupBy("lang", "feature")
            .sum("n")
            .toArrow()
        )
        language, feature, total = (column.to_numpy() for column in totals.columns)
        counts[language, feature] = total
    feature_probs, script_shares = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.split(counts, [_NUM_FEATURES], axis=1)
    )
    background = feature_probs.sum(axis=0) / max(len(languages), 1) + 1 / _NUM_FEATURES
    weights = np.log(feature_probs + _SMOOTHING * background).astype(np.float32)
    weights[:, 0] = 0
    expected_log_probs = _leave_one_out_scores(counts[:, :_NUM_FEATURES])
    return LanguageModel(
        languages, weights, script_shares >= _MIN_SCRIPT_SHARE, expected_log_probs
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id``, the dominant ``lang``, its ``score`` and the ``spans`` of each full text.

    A span has a ``lang`` and covers ``[start, end)`` in zero-based code points. The score is the
    share of letters in spans of the dominant language, with each span weighted by its probability.
    Letters in a script unknown to the model lower the score, as do out-of-distribution spans such
    as gibberish.

    A null text, a text without letters, or a model without languages gives ``und``, 0 and no spans.
    Ties are broken by language name. Returns one row per input row, including duplicates, without a
    shuffle. Null ids are passed through, and extra columns are ignored.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _batch_bytes(model)):
            labels, _ = _label_texts(batch["text"], model, switch_penalty)
            yield pa.record_batch({"doc_id": batch["doc_id"], **labels})

    return select_id_and_text(documents).mapInArrow(
        label_batches, f"doc_id long, {_LABEL_SCHEMA}"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    switch_penalty: float = 12.0,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows whose combined score in ``languages`` is at least ``min_score``.

    ``languages`` defaults to all of the model's, and an unknown one raises ``ValueError``. Each is
    scored as ``identify_languages`` scores the dominant one, so a text that mixes target languages
    is kept. Null texts and texts without letters are dropped, as are those mostly in another
    language, an unknown script, gibberish or ambiguous spans. Duplicate rows are evaluated
    independently, and all columns are preserved.
    """
    if unknown := set(languages or ()) - set(model.languages):
        raise ValueError(f"the model has not learned {sorted(unknown)}")
    target_idx = [
        i
        for i, name in enumerate(model.languages)
        if languages is None or name in languages
    ]

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _score_languages(texts, model, switch_penalty)[:, target_idx].sum(axis=1)
        )

    return documents.filter(score(col("text").cast("string")) >= min_score)


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best label for each row of ``scores``, which concatenates sequences of ``lengths``.

    Sequences are packed time-major, longest first, so each step works on one contiguous slice.
    """
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    time_step = concat_ranges(0, lengths)
    step_offsets = counts_to_offsets(np.bincount(time_step))
    packed_idx = step_offsets[time_step] + np.repeat(length_rank, lengths)
    lattice = np.empty_like(scores)
    lattice[packed_idx] = scores - scores.max(axis=1, keepdims=True)
    bounds = step_offsets.tolist()
    for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:]):
        current = lattice[start:end]
        current += np.maximum(
            lattice[prev_start : prev_start + end - start], -switch_penalty
        )
        current -= np.maximum.reduce(current, axis=1, keepdims=True)
    labels = lattice.argmax(axis=1)
    keeps_label = lattice >= -switch_penalty
    rows = np.arange(len(lattice))
    bounds.reverse()
    for end, start, prev_start in zip(bounds, bounds[1:], bounds[2:]):
        prev_step = slice(prev_start, prev_start + end - start)
        next_labels = labels[start:end]
        np.copyto(
            labels[prev_step],
            next_labels,
            where=keeps_label[rows[prev_step], next_labels],
        )
    return labels[packed_idx]


class _WordFeatures:
    """Words (runs of letters and marks) in a batch of texts, with hashed unigrams and trigrams."""

    def __init__(self, texts: pa.Array):
        decoded = [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        lowercase, char_scripts = (
            table[code_points] for table in _character_tables(code_points)
        )
        in_word = lowercase[1:-1] != 0
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        word_scripts = np.maximum.reduceat(char_scripts[1:], boundaries[::2])
        has_letter = word_scripts != _NO_SCRIPT
        self.starts = boundaries[::2][has_letter]
        self.ends = boundaries[1::2][has_letter]
        self.scripts = word_scripts[has_letter]
        self.text_starts = counts_to_offsets([len(text) + 1 for text in decoded])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        unigram = lowercase[1:-1] * np.uint32(0x9E3779B1)
        trigram = (lowercase[:-2] * np.uint32(0x85EBCA6B) ^ unigram) + lowercase[2:]
        trigram *= np.uint32(0xC2B2AE35) * in_word
        # Characters between words map to feature 0.
        self.features = [
            hashed >> np.uint32(32 - _FEATURE_BITS) for hashed in (unigram, trigram)
        ]


def _character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase (0 for non-word characters) and script lookup tables for ``code_points``."""
    counts = np.bincount(code_points)
    lowercase = np.zeros(len(counts), np.uint32)
    scripts = np.zeros(len(counts), np.uint8)
    for code in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code))[0]
        lowercase[code] = ord(chr(code).lower()[0]) if category in "LM" else 0
        scripts[code] = _OTHER_SCRIPT if category == "L" else _NO_SCRIPT
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            block = scripts[first : last + 1]
            block[block != _NO_SCRIPT] = script_id
    return lowercase, scripts


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language and batch. Per-script word counts are appended after them."""
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES // _CHUNKS_PER_BATCH):
        for language in batch["lang"].unique():
            words = _WordFeatures(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts = sum(
                np.bincount(hashed, minlength=_NUM_FEATURES)
                for hashed in words.features
            )
            counts = np.concatenate([[0], counts[1:], np.bincount(words.scripts)])
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(feature_ids)),
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )


def _leave_one_out_scores(counts: np.ndarray) -> np.ndarray:
    """Estimate each language's log-probability per letter on unseen text by leave-one-out.

    Holding out each occurrence lowers the estimate for languages with little training text.
    """
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    held_out = np.log(np.maximum(counts - 1, 0) / totals + _SMOOTHING / _NUM_FEATURES)
    return 2 * (counts / totals * held_out).sum(axis=1).astype(np.float32)


def _batch_bytes(model: LanguageModel) -> int:
    return min(_BATCH_BYTES, _SCORES_PER_BATCH // max(len(model.languages), 1))


def _score_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> np.ndarray:
    """Score each text in every language, working in chunks to limit memory use.

    Texts are bucketed by length, since ``viterbi`` takes a step per word of a chunk's longest text.
    """
    pa.default_memory_pool().release_unused()
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    order = np.argsort(byte_lengths, kind="stable")
    chunk_ids = (
        counts_to_offsets(byte_lengths[order])[:-1]
        * _CHUNKS_PER_BATCH
        // _batch_bytes(model)
    )
    lang_scores = np.zeros((len(texts), len(model.languages)))
    for chunk_id in np.unique(chunk_ids):
        rows = order[chunk_ids == chunk_id]
        lang_scores[rows] = _label_texts(texts.take(rows), model, switch_penalty)[1]
    return lang_scores


def _word_scores(
    words: _WordFeatures, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word-by-language score matrix, with -inf where the script excludes the language.

    Also returns each word's excess surprisal: how far below ``typical`` it scores in the language
    that fits it best.
    """
    unigrams, trigrams = words.features
    char_scores = (
        weights.take(unigrams) + weights.take(trigrams) for weights in model.weights
    )
    scores = np.stack([np.add.reduceat(row, words.starts) for row in char_scores])
    script_mismatch = (~model.scripts & model.scripts.any(axis=0))[:, words.scripts]
    scores[script_mismatch] = -np.inf
    word_lengths = (words.ends - words.starts).astype(np.float32)
    surprisal = (np.outer(model.typical, word_lengths) - scores).min(axis=0)
    scores = np.maximum(scores - scores.max(axis=0), -_WORD_EVIDENCE)
    scores[script_mismatch] = -np.inf
    return np.ascontiguousarray(scores.T), surprisal


def _label_texts(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return the label columns for ``identify_languages`` and each text's per-language scores."""
    if not model.languages:
        texts = pa.nulls(len(texts), pa.string())
        no_scripts = np.zeros((1, _OTHER_SCRIPT + 1), bool)
        model = LanguageModel(
            (UNDETERMINED,), np.zeros((1, _NUM_FEATURES)), no_scripts, np.zeros(1)
        )
    words = _WordFeatures(texts)
    scores, surprisal = _word_scores(words, model)
    word_labels = viterbi(scores, words.counts, switch_penalty)
    word_rows = segment_ids(words.counts)

    is_span_start = run_start_mask(word_rows, word_labels)
    first_word = np.flatnonzero(is_span_start)
    last_word = first_word + run_lengths(is_span_start) - 1
    span_rows = word_rows[first_word]
    span_labels = word_labels[first_word]
    span_scores = np.add.reduceat(scores, first_word, dtype=np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(first_word)), span_labels] / likelihoods.sum(
        axis=1
    )

    word_lengths = words.ends - words.starts
    known_script_letters = np.add.reduceat(
        word_lengths * model.scripts.any(axis=0)[words.scripts], first_word
    )
    surprisal = np.add.reduceat(
        surprisal, first_word, dtype=np.float64
    ) / np.add.reduceat(word_lengths, first_word)
    surprisal_discount = np.exp(np.minimum(_SURPRISAL_TOLERANCE - surprisal, 0))
    lang_scores = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        lang_scores,
        (span_rows, span_labels),
        known_script_letters * confidence * surprisal_discount,
    )
    lang_scores /= np.maximum(np.bincount(word_rows, word_lengths, len(texts)), 1)[
        :, None
    ]

    lang_names = pa.array([*model.languages, UNDETERMINED])
    text_offsets = words.text_starts[span_rows]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_word] - text_offsets,
            words.ends[last_word] - text_offsets,
            lang_names.take(span_labels),
        ],
        ["start", "end", "lang"],
    )
    columns = {
        "lang": lang_names.take(
            np.where(words.counts > 0, lang_scores.argmax(axis=1), len(lang_names) - 1)
        ),
        "score": pa.array(np.minimum(lang_scores.max(axis=1), 1.0)),
        "spans": to_list_array(np.bincount(span_rows, minlength=len(texts)), spans),
    }
    return columns, lang_scores
