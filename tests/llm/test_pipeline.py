"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import with_conflicting_columns
from wardlake.llm.__main__ import main
from wardlake.session import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, removed_lines int, token_ids int"


def test_pipeline_applies_every_stage(spark, tiny_dir, tmp_path, monkeypatch):
    source = pq.read_table(f"{tiny_dir}/documents.parquet")
    template = max(source.to_pylist(), key=lambda doc: len(set(doc["text"].split())))
    words = sorted(set(template["text"].split()))[::3]
    passage = " ".join(words)
    # Injected cases: no letters, null text, a passage, and its exact, near and line-level duplicates.
    texts = [
        "12 34 !",
        None,
        passage,
        passage,
        f"{passage} {words[0]}",
        f"{' '.join(words[::-1])}\n{passage}",
    ]
    injected = [
        template | {"doc_id": 10**6 + i, "text": text} for i, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(source.to_pylist() + injected, source.schema),
        tmp_path / "documents.parquet",
    )

    outputs = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: outputs.append(materialize(df)) or outputs[-1],
    )
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(
        df.dtypes == outputs[0].dtypes and df.columns == source.column_names
        for df in outputs[:-1]
    )

    identified, cleaned, deduped, mixed = (df.collect() for df in outputs[:-1])
    retained = [
        {doc.doc_id - 10**6 for doc in docs if doc.doc_id >= 10**6}
        for docs in (identified, cleaned, deduped)
    ]
    assert retained == [{2, 3, 4, 5}, {2, 4, 5}, {2, 5}]
    assert len(identified) >= 0.97 * source.num_rows
    [shortened] = [doc for doc in deduped if doc.doc_id == 10**6 + 5]
    assert (shortened.text, shortened.n_chars) == (" ".join(words[::-1]), len(passage))
    assert set(mixed) < set(deduped) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(row.doc_id for row in tokens) == Counter(doc.doc_id for doc in mixed)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in tokens
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [1, 1, 4, None]),
        ("line_dedup", [1, 2, 3]),
        ("near_dedup", [1, 2, 3]),
        ("source_mix", [1, 2, 3, 4]),
        ("tokenize", [1, 1, 2, 3, 4, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, stage, kept):
    texts = {
        1: "many long words " * 20_000,
        2: None,
        3: "",
        4: "many long words " * 20_000,
        None: "words",
    }
    rows = [
        (doc_id, text, "en" if doc_id == 1 else None, None, None, 7, 7)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, [rows[0], *rows], SCHEMA)
    )
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result = run_stage(spark, docs, "").collect()
    assert Counter(row.doc_id for row in result) == Counter(kept)
    assert (
        all(row.round_trips for row in result)
        if stage == "tokenize"
        else set(result) <= set(docs.collect())
    )
    assert run_stage(spark, docs.limit(0), "").collect() == []


def test_cli_writes_query_output(spark, tiny_dir, tmp_path):
    main(["archived_pages", tiny_dir, f"{tmp_path}/report"])
    assert (
        spark.read.parquet(f"{tmp_path}/report").count()
        == pq.read_table(f"{tiny_dir}/pages.parquet").num_rows
    )
