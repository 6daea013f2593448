"""Tests for language identification. The sentences are synthetic test data."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, create_documents_df
from wardlake.llm import queries
from wardlake.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from wardlake.session import create_local_dataframe
from wardlake.sources.datasets import load_table

SENTENCES = {
    "en": "the quick brown fox jumps over the lazy dog while the other dogs watch with nothing to do",
    "de": "zwölf große Boxkämpfer jagen sich quer über einen Deich und keiner weiß eigentlich warum",
    "ru": "съешь же ещё этих мягких французских булок да выпей чаю",
    "hi": "यह एक छोटा वाक्य है",
    "ja": "これは短い文です",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *SENTENCES.items(),
        ("en", SENTENCES["en"]),
        (None, "no label"),
        ("fr", None),
        ("fr", ""),
    ]
    return fit_language_model(
        create_local_dataframe(spark, rows, "lang string, text string")
    )


def predictions(spark, model, texts):
    rows = (
        identify_languages(create_documents_df(spark, texts), model)
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(texts) + 2
    predictions_by_id = {row["doc_id"]: row["language"] for row in rows}
    return [predictions_by_id[doc_id] for doc_id in range(len(texts))]


def test_viterbi_matches_brute_force():
    lengths = np.array([3, 0, 6, 1, 5, 6])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    paths = np.split(viterbi_decode(scores, lengths, 0.8), np.cumsum(lengths))
    for path, emissions in zip(
        paths, np.split(scores, np.cumsum(lengths)), strict=True
    ):
        path_scores = {
            states: emissions[range(len(emissions)), states].sum()
            - 0.8 * sum(a != b for a, b in pairwise(states))
            for states in product(range(3), repeat=len(emissions))
        }
        assert tuple(path) == max(path_scores, key=path_scores.get)


def test_segments_multilingual_text_into_spans(spark, model):
    parts = [("en", SENTENCES["en"].upper()), *SENTENCES.items()][::-1]
    text = " 😀 ".join(sentence for _, sentence in parts)
    mixed_result, loanword_result = predictions(
        spark, model, [text, "the quick brown über fox jumps"]
    )
    spans = [
        (span["lang"], text[span["start"] : span["end"]])
        for span in mixed_result["spans"]
    ]
    assert spans == [*parts[:4], ("en", f"{parts[4][1]} 😀 {parts[5][1]}")]
    assert mixed_result["lang"] == "en" and 0.4 < mixed_result["score"] < 0.6
    assert loanword_result["spans"] == [{"start": 0, "end": 30, "lang": "en"}]


def test_classifies_edge_case_texts(spark, model):
    texts = [
        "щ",
        None,
        "",
        "12 … !",
        "\u0301",
        "λόγος",
        (SENTENCES["de"] + " ") * 3000,
        "the" * 100_000,
    ]
    actual = [
        (row["lang"], round(row["score"], 3))
        for row in predictions(spark, model, texts)
    ]
    assert actual == [("ru", 1), *[("und", 0)] * 4, ("en", 0), ("de", 1), ("en", 1)]


def test_filter_keeps_only_high_confidence_texts_and_preserves_columns(spark, model):
    docs = create_documents_df(
        spark, [None, SENTENCES["de"], f"{SENTENCES['en']} {SENTENCES['de']}", "42"]
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and list(collect_by_id(filtered_df)) == [
        1
    ]


def test_handles_empty_training_data_and_empty_input(spark, model):
    untrained_model = fit_language_model(
        create_local_dataframe(spark, [], "lang string, text string")
    )
    assert predictions(spark, untrained_model, ["words"]) == [
        {"lang": "und", "score": 0, "spans": []}
    ]
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy(spark, small_dir):
    docs = collect_by_id(load_table(spark, small_dir, "documents"))
    results = collect_by_id(queries.language_predictions(spark, small_dir))
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        results.keys() == docs.keys()
        and {doc_id for doc_id in results if results[doc_id]["held_out"]}
        == held_out_ids
    )
    assert (
        np.mean(
            [
                results[doc_id]["lang_pred"] == docs[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in results.values())
