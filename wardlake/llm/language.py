"""Language identification with support for mixed-language text.

A word is a sequence of letters in a single script. Its candidate languages are those that used that
script in the training data, and a character n-gram naive Bayes model scores the word for each of them.
Viterbi decoding then finds the best label sequence, applying a penalty for each language switch.
Training counts n-grams in Spark. Inference broadcasts a fixed-size model and requires no shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, make_valid_utf8

from wardlake.functions.sql import aggregate
from wardlake.llm.batches import (
    concatenated_ranges,
    lengths_to_offsets,
    pack_lists,
    iter_text_batches,
)
from wardlake.session import create_local_dataframe

UNDETERMINED = "und"

# Unicode blocks by script. Letters in all other blocks are grouped into a single catch-all script.
SCRIPT_RANGES = {
    "Latin": (
        (0x41, 0x36F),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F), (0xA640, 0xA69F)),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# A language is a candidate for a script if at least this fraction of its training letters are in that script.
MIN_SCRIPT_SHARE = 0.01
NGRAM_ORDERS = 5
NGRAM_BUCKET_BITS = 17
# Caps the model size, which is about 0.5 MB per language.
MAX_LANGUAGES = 256

_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_MARK_FLAG = 0x80
_NUM_BUCKETS = 1 << NGRAM_BUCKET_BITS
_SMOOTHING = 0.02
_EXCLUDED_LOG_PROB = -1e4
_SLICE_BYTES = 2**21
_MAX_SCORING_BYTES = 2**25

LANGUAGE_TYPE = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and script usage for each language, most frequent language first."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    script_table: np.ndarray
    switch_penalty: float


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 4000, switch_penalty: float = 20.0
) -> LanguageModel:
    """Train a model on the rows that have both ``text`` and ``lang``.

    Languages with more than ``docs_per_language`` rows are downsampled to about that many using a
    hash of the text, and duplicate texts count once. ``switch_penalty`` is in nats. With no training
    rows, the model has no languages.
    """
    spark = docs.sparkSession
    labelled_df = (
        docs.select("text", "lang")
        .where(col("lang") != UNDETERMINED)
        .where("text <> ''")
    )
    doc_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    sample_rates = [
        (lang, lang_id, docs_per_language / doc_count)
        for lang_id, (lang, doc_count) in enumerate(doc_counts)
    ]
    with_rates_df = labelled_df.join(
        broadcast(
            create_local_dataframe(
                spark, sample_rates, "lang string, language int, rate double"
            )
        ),
        "lang",
    )
    sampled_df = with_rates_df.where(
        f"pmod(xxhash64(text), {2**32}) < rate * {2**32}"
    ).select("language", "text")
    training_df = sampled_df.distinct().repartition(2 * len(doc_counts) or 1)

    script_table = _build_script_table()
    counts = _count_features(training_df, len(doc_counts), script_table)
    ngram_counts = counts[:, :_NUM_BUCKETS]
    letter_counts = counts[:, _NUM_BUCKETS:]
    ngram_frequencies = ngram_counts / np.maximum(
        ngram_counts.sum(axis=1, keepdims=True), 1
    )
    return LanguageModel(
        languages=tuple(lang for lang, _ in doc_counts),
        log_probabilities=np.log(ngram_frequencies + _SMOOTHING / _NUM_BUCKETS).astype(
            np.float32
        ),
        uses_script=letter_counts
        >= np.maximum(MIN_SCRIPT_SHARE * letter_counts.sum(axis=1, keepdims=True), 1),
        script_table=script_table,
        switch_penalty=switch_penalty,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``language`` struct column, using the full ``text`` as the only input.

    ``spans`` lists single-language segments as code point offsets, end exclusive. ``lang`` is the language
    with the most letters, with ties broken by training frequency. ``score``, from 0 to 1, is that language's
    fraction of the letters times the model's confidence in it. Text that is null or has no letters is
    labelled ``und`` with score 0 and no spans, as is all text if the model has no languages. Text written
    entirely in scripts that no language uses falls back to the most frequent language with score 0.
    Duplicate rows are preserved, empty input produces empty output, and other columns pass through unchanged.
    """
    return docs.withColumn("language", _language_column(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose `identify_languages` score is at least ``min_score``, unchanged. ``und`` scores 0."""
    return docs.where(_language_column(model)["score"] >= min_score)


def _language_column(model: LanguageModel) -> Column:
    slice_bytes = min(_SLICE_BYTES, _MAX_SCORING_BYTES // max(len(model.languages), 1))

    @arrow_udf(LANGUAGE_TYPE)
    def language_udf(texts: pa.Array) -> pa.Array:
        # Batch texts of similar length together for Viterbi decoding.
        length_order = pc.sort_indices(pc.binary_length(texts)).to_numpy()
        predictions = [
            _predict_languages(batch, model)
            for batch in iter_text_batches(texts.take(length_order), slice_bytes)
        ]
        return pa.concat_arrays(predictions).take(np.argsort(length_order))

    return language_udf(make_valid_utf8("text"))


@cache
def _build_script_table() -> np.ndarray:
    """Build a code point lookup table: the script id for letters, the id plus `_MARK_FLAG` for marks, otherwise 0."""
    table = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    categories = np.frombuffer(
        "".join(map(unicodedata.category, map(chr, range(len(table))))).encode(), "S1"
    )[::2]
    table[categories == b"M"] |= _MARK_FLAG
    table[(categories != b"L") & (categories != b"M")] = 0
    return table


class _Words(NamedTuple):
    """The words in a batch of texts, in order. ``form`` indexes into ``forms``, the distinct words in UTF-32."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    form: np.ndarray
    forms: pa.Array


def _tokenize_words(texts: pa.Array, script_table: np.ndarray) -> _Words:
    code_points = np.frombuffer(
        " ".join(["", *pc.utf8_lower(texts).to_pylist(), ""]).encode("utf-32-le"),
        np.uint32,
    )
    char_classes = script_table[code_points]
    scripts = char_classes & (_MARK_FLAG - 1)
    run_offsets = np.concatenate(
        [[0], np.flatnonzero(scripts[1:] != scripts[:-1]) + 1, [len(code_points)]]
    )
    run_classes = char_classes[run_offsets[:-1]]
    if (run_classes & _MARK_FLAG).any():
        run_classes = np.minimum.reduceat(char_classes, run_offsets[:-1])
    is_word = (run_classes > 0) & (run_classes < _MARK_FLAG)

    buffers = [
        None,
        pa.py_buffer(run_offsets * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    encoded_words = (
        pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers)
        .filter(is_word)
        .dictionary_encode()
    )
    starts = run_offsets[:-1][is_word]
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    lengths = np.diff(run_offsets)[is_word]
    form_ids = encoded_words.indices.to_numpy()
    return _Words(
        text_ids,
        starts - text_starts[text_ids],
        lengths,
        scripts[starts],
        form_ids,
        encoded_words.dictionary,
    )


def _hash_ngrams(forms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield form ids and hash buckets for each n-gram order, padding both ends of each word with a boundary marker."""
    lengths = pc.binary_length(forms).to_numpy() // 4
    form_ids = np.repeat(np.arange(len(forms)), lengths + 2)
    code_points = np.ones(len(form_ids), np.uint32)
    letter_positions = concatenated_ranges(
        lengths_to_offsets(lengths + 2)[:-1] + 1, lengths
    )
    code_points[letter_positions] = np.frombuffer(
        forms.buffers()[2] or b"", np.uint32, len(letter_positions)
    )
    hashes = np.zeros(len(code_points), np.uint32)
    for offset in range(NGRAM_ORDERS):
        next_chars = code_points[offset:]
        hashes = hashes[: len(next_chars)]
        hashes = ((hashes ^ (hashes >> 15)) + next_chars) * np.uint32(0x9E3779B1)
        within_word = form_ids[: len(next_chars)] == form_ids[offset:]
        yield form_ids[offset:][within_word], hashes[within_word] >> (
            32 - NGRAM_BUCKET_BITS
        )


def _count_features(
    training_df: DataFrame, language_count: int, script_table: np.ndarray
) -> np.ndarray:
    """Return one row per language with its n-gram bucket counts, followed by its letter counts per script."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                ngram_counts = np.zeros(_NUM_BUCKETS)
                letter_counts = np.zeros(_OTHER_SCRIPT + 1)
                for texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["language"], language)),
                    _SLICE_BYTES,
                ):
                    words = _tokenize_words(texts, script_table)
                    letter_counts += np.bincount(
                        words.script, words.length, len(letter_counts)
                    )
                    form_counts = np.bincount(words.form)
                    for form_ids, buckets in _hash_ngrams(words.forms):
                        ngram_counts += np.bincount(
                            buckets, form_counts[form_ids], _NUM_BUCKETS
                        )
                feature_counts = np.concatenate([ngram_counts, letter_counts])
                feature_ids = np.flatnonzero(feature_counts)
                yield pa.record_batch(
                    {
                        "cell": language.as_py() * len(feature_counts) + feature_ids,
                        "seen": feature_counts[feature_ids],
                    }
                )

    totals = aggregate(
        training_df.mapInArrow(count_partition, "cell bigint, seen double"),
        ["cell"],
        seen="sum(seen)",
    ).toArrow()
    counts = np.zeros((language_count, _NUM_BUCKETS + _OTHER_SCRIPT + 1))
    counts.flat[totals["cell"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _score_words(words: _Words, model: LanguageModel) -> np.ndarray:
    """Return one row per word with its relative log-likelihood in each language, averaged over the n-gram orders."""
    scores = np.zeros((len(model.languages), len(words.forms)))
    for form_ids, buckets in _hash_ngrams(words.forms):
        for language_scores, log_probabilities in zip(
            scores, model.log_probabilities, strict=True
        ):
            language_scores += np.bincount(
                form_ids, log_probabilities[buckets], len(words.forms)
            )
    form_scripts = np.zeros(len(words.forms), np.uint8)
    form_scripts[words.form] = words.script
    masked_scores = np.where(
        model.uses_script[:, form_scripts],
        scores / NGRAM_ORDERS,
        scores.min(axis=0) + _EXCLUDED_LOG_PROB,
    )
    return np.ascontiguousarray((masked_scores - masked_scores.max(axis=0)).T)[
        words.form
    ]


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi state for each row of ``scores``, which holds concatenated sequences of the given ``lengths``.

    Sequences are decoded as a batch, longest first, so the active sequences at each time step form a prefix.
    """
    time_steps = concatenated_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    packed_indices = step_offsets[time_steps] + np.repeat(
        np.argsort(np.argsort(-lengths, stable=True)), lengths
    )
    path_scores = np.empty_like(scores)
    path_scores[packed_indices] = scores
    step_bounds = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            step_offsets[2:].tolist(),
            strict=True,
        )
    )
    for prev_start, start, stop in step_bounds:
        prev_scores = path_scores[prev_start : prev_start + stop - start]
        path_scores[start:stop] += np.maximum(
            prev_scores, prev_scores.max(axis=1, keepdims=True) - switch_penalty
        )

    states = path_scores.argmax(axis=1)
    is_self_transition = (
        path_scores >= path_scores.max(axis=1, keepdims=True) - switch_penalty
    )
    backpointers = np.where(
        is_self_transition, np.arange(path_scores.shape[1]), states[:, None]
    ).ravel()
    row_starts = np.arange(len(path_scores)) * path_scores.shape[1]
    for prev_start, start, stop in reversed(step_bounds):
        prev_rows = slice(prev_start, prev_start + stop - start)
        states[prev_rows] = backpointers[row_starts[prev_rows] + states[start:stop]]
    return states[packed_indices]


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    words = _tokenize_words(
        texts if model.languages else pa.repeat("", len(texts)), model.script_table
    )
    scores = _score_words(words, model) if model.languages else np.zeros((0, 1))
    label_count = scores.shape[1]
    labels = viterbi_decode(
        scores, np.bincount(words.text, minlength=len(texts)), model.switch_penalty
    )
    text_label_keys = words.text * label_count + labels

    letter_counts = np.bincount(words.text, words.length, len(texts))
    known_letter_counts = words.length * model.uses_script.any(axis=0)[words.script]
    letters_by_language = np.bincount(
        text_label_keys, known_letter_counts, len(texts) * label_count
    ).reshape(-1, label_count)
    dominant_labels = letters_by_language.argmax(axis=1)
    is_dominant = labels == dominant_labels[words.text]
    log_likelihoods = np.column_stack(
        [
            np.bincount(words.text, column * is_dominant, len(texts))
            for column in scores.T
        ]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(texts)), dominant_labels] / likelihoods.sum(
        axis=1
    )
    score = confidence * letters_by_language.max(axis=1) / np.maximum(letter_counts, 1)

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    first_words = np.flatnonzero(np.diff(text_label_keys, prepend=-1))
    last_words = np.flatnonzero(np.diff(text_label_keys, append=-1))
    starts = words.start[first_words].astype(np.int32)
    ends = (words.start[last_words] + words.length[last_words]).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [starts, ends, lang_codes.take(labels[first_words])], ["start", "end", "lang"]
    )
    lang = lang_codes.take(
        np.where(letter_counts > 0, dominant_labels, len(model.languages))
    )
    spans_per_text = np.bincount(words.text[first_words], minlength=len(texts))
    return pa.StructArray.from_arrays(
        [lang, score, pack_lists(spans, spans_per_text)], ["lang", "score", "spans"]
    )
