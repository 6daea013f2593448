"""Tests for byte-level BPE, using tiktoken as the reference."""

from hashlib import sha256
from random import Random

import pytest
import tiktoken

from tests.llm.corpus import CONFLICTING_COLUMNS, collect_by_id, create_documents_df
from wardlake.llm import bpe, queries
from wardlake.session import create_local_dataframe
from wardlake.sources.datasets import load_table


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_SLICE_BYTES", 3000)
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 200)
    rng = Random(1)
    fragments = [
        "a",
        "aa",
        "th",
        "e",
        " ",
        "  ",
        "\n",
        "\t",
        "'s",
        "'",
        "7",
        "é",
        "😀",
        "中",
        "\x00",
        "\x1c",
        "\xa0",
        ".",
    ]
    texts = [
        "Hello, world! It's <|endoftext|> here.  ",
        None,
        "",
        " ",
        "a" * 301,
        " " + "a" * 50_001 + " short " + "".join(rng.choices("abcdeé中", k=20_000)),
        "many words " * 50_000,
        *("".join(rng.choices(fragments, k=200)) for _ in range(40)),
    ]
    encoded_df = bpe.encode_and_decode(create_documents_df(spark, texts), vocabulary)
    rows = encoded_df.toArrow().to_pylist()
    assert (
        encoded_df.columns
        == ["doc_id", "text", *CONFLICTING_COLUMNS, "token_ids", "decoded"]
        and len(rows) == len(texts) + 2
    )
    for row in rows:
        assert row["token_ids"] == expected_ids(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()


def test_merges_leftmost_pair_first_on_rank_tie(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
    }
    texts_df = create_local_dataframe(
        spark, [("aaa", "stale"), ("abc", None)], "text string, token_ids string"
    )
    assert dict(bpe.encode(texts_df, bpe.Vocabulary.of(ranks)).collect()) == {
        "aaa": [257, 97],
        "abc": [97, 256],
    }


def test_added_word_unreachable_by_merges_is_single_token_as_in_tiktoken(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"abcd": 257}
    encoding = tiktoken.Encoding(
        "added", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = {
        text: encoding.encode_ordinary(text)
        for text in ("abcd", "abcde", "ab abcd.abcd", "")
    }
    texts_df = create_local_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    assert (
        expected["abcd"] == [257]
        and dict(bpe.encode(texts_df, bpe.Vocabulary.of(ranks)).collect()) == expected
    )


def test_decode_handles_empty_null_and_invalid_token_ids(
    spark, vocabulary, expected_ids
):
    token_id_lists = [expected_ids("one 😀"), [], None, [0, 10**6], [0, None]]
    tokens_df = create_local_dataframe(
        spark, list(enumerate(token_id_lists)), "n int, token_ids array<int>"
    )
    decoded = [
        row.decoded for row in sorted(bpe.decode(tokens_df, vocabulary).collect())
    ]
    assert decoded == ["one 😀".encode(), b"", b"", None, None]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.encode_and_decode(create_documents_df(spark, []), vocabulary).collect()
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary.of({b"a": 0})


def test_token_report_matches_tiktoken(spark, tiny_dir, expected_ids):
    report = collect_by_id(queries.token_report(spark, tiny_dir))
    for doc_id, doc in collect_by_id(load_table(spark, tiny_dir, "documents")).items():
        token_ids = expected_ids(doc["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), doc["text"])
        ]
        assert list(report.pop(doc_id).values()) == [doc_id, len(token_ids), *digests]
    assert not report
