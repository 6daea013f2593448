"""Tests for line deduplication against a brute-force search over all runs of consecutive lines."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, query_duckdb
from tests.llm.corpus import assert_no_python_udfs, collect_by_id, create_documents_df
from wardlake.llm import queries
from wardlake.llm.line_dedup import remove_repeated_runs
from wardlake.sources.datasets import load_table


def reference_repeated_lines(
    texts: dict[int, str | None], min_lines: int, min_chars: int
) -> dict[int, list[int]]:
    seen_runs, removed_lines = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = {
            n: line.strip(" \t\r")
            for n, line in enumerate((text or "").split("\n"))
            if line.strip(" \t\r")
        }
        line_numbers, duplicate_lines = list(lines), set()
        for start in range(len(line_numbers)):
            for stop in range(start + 1, len(line_numbers) + 1):
                run = tuple(
                    lines[line_number] for line_number in line_numbers[start:stop]
                )
                if run in seen_runs:
                    duplicate_lines.update(line_numbers[start:stop])
                elif len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    seen_runs.add(run)
        removed_lines[doc_id] = sorted(duplicate_lines)
    return removed_lines


def reference_boilerplate_lines(
    texts: dict[int, str | None], copies: int
) -> dict[int, list[int]]:
    lines_by_doc = {
        doc_id: [line.strip(" \t\r") for line in (text or "").split("\n")]
        for doc_id, text in texts.items()
    }
    counts = Counter(line for lines in lines_by_doc.values() for line in lines)
    duplicate_lines = reference_repeated_lines(texts, 1, 1)
    return {
        doc_id: [n for n in duplicate_lines[doc_id] if counts[lines[n]] >= copies]
        for doc_id, lines in lines_by_doc.items()
    }


def assert_lines_deduplicated(
    actual: dict,
    texts: dict[int, str | None],
    min_lines: int,
    min_chars: int,
    copies: int | None = None,
) -> None:
    expected = reference_repeated_lines(texts, min_lines, min_chars)
    if copies:
        boilerplate = reference_boilerplate_lines(texts, copies)
        expected = {
            doc_id: sorted({*line_numbers, *boilerplate[doc_id]})
            for doc_id, line_numbers in expected.items()
        }
    assert (
        any(expected.values())
        and {doc_id: row["removed_lines"] for doc_id, row in actual.items()} == expected
    )
    for doc_id, text in texts.items():
        expected_text = text and "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in expected[doc_id]
        )
        assert actual[doc_id]["text"] == expected_text


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 12), (5, 1000), (1, 1)])
def test_random_lines_match_brute_force(spark, min_lines, min_chars):
    rng = Random(min_lines)
    lines = [
        "a",
        "b",
        " b\r",
        "c",
        "",
        " ",
        "ééé😀éé",
        "seven..",
        "a line that is long",
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(1, 25))) for _ in range(60)
    ] + [None, "", "\n\n", "x\n" * 9]
    docs = create_documents_df(spark, texts)
    cleaned_df = remove_repeated_runs(docs, min_lines, min_chars)
    assert cleaned_df.columns == [*docs.columns, "removed_lines"]
    assert_no_python_udfs(cleaned_df)
    assert_lines_deduplicated(
        collect_by_id(cleaned_df), dict(enumerate(texts)), min_lines, min_chars
    )


def test_detects_duplicate_run_whose_lines_first_occur_separately(spark):
    actual = collect_by_id(
        remove_repeated_runs(
            create_documents_df(
                spark, ["a\n1\n2\nb\n3\n4\nc", "a\nb\nc", "x\na\nb\nc\ny"]
            )
        )
    )
    assert [actual[doc_id]["text"] for doc_id in (1, 2)] == ["a\nb\nc", "x\ny"]


def test_removes_very_long_duplicate_run(spark):
    text = "\n".join(f"line {i}" for i in range(30_000))
    actual = collect_by_id(
        remove_repeated_runs(
            create_documents_df(spark, ["short", text, f"head\n{text}\ntail"])
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(3)] == [
        "short",
        text,
        "head\ntail",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(create_documents_df(spark, [])).collect() == []


def test_keeps_only_first_occurrence_of_short_boilerplate(spark, tmp_path):
    texts = [f"Menu\nstory {i}\nAll rights reserved." for i in range(3)]
    docs = create_documents_df(spark, texts).select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.deduplicated_lines(spark, str(tmp_path))
    for cleaned_df in (
        report_df,
        corpus_pipeline.remove_repeated_lines(spark, docs, ""),
    ):
        assert {n: row["text"] for n, row in collect_by_id(cleaned_df).items()} == {
            0: texts[0],
            1: "story 1",
            2: "story 2",
        }


def test_removes_duplicate_run_but_keeps_isolated_repeated_line(spark, tmp_path):
    texts = ["a\nb\nc\nd\nYes.", "Yes.\nx\na\nb\nc\ny"]
    docs = create_documents_df(spark, texts).select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.deduplicated_lines(spark, str(tmp_path))
    for cleaned_df in (
        report_df,
        corpus_pipeline.remove_repeated_lines(spark, docs, ""),
    ):
        assert {n: row["text"] for n, row in collect_by_id(cleaned_df).items()} == {
            0: texts[0],
            1: "Yes.\nx\ny",
        }


def test_sample_documents_match_brute_force(spark, tiny_dir):
    texts = dict(
        load_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    assert_lines_deduplicated(
        collect_by_id(queries.deduplicated_lines(spark, tiny_dir)),
        texts,
        3,
        200,
        copies=3,
    )


def test_larger_sample_matches_duckdb(spark, small_dir):
    expected = query_duckdb(small_dir, queries.DEDUPLICATED_LINES_SQL)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(queries.deduplicated_lines(spark, small_dir), expected)
