"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from random import Random

import pytest

from tests.compare import assert_same_rows, query_duckdb
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    reference_connected_components,
)
from wardlake.llm import jaccard, queries
from wardlake.llm.jaccard import (
    JaccardRule,
    drop_near_duplicates,
    group_similar_documents,
)
from wardlake.sources.datasets import load_table


def brute_force_groups(
    texts: dict[int, str | None], rule: JaccardRule
) -> dict[int, dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(1, len(words) - rule.words + 1)) if words else []
        shingles[doc_id] = {
            tuple(words[start : start + rule.words]) for start in starts
        }
    adjacency = {
        a: [
            b
            for b, y in shingles.items()
            if a != b and x & y and 100 * len(x & y) >= rule.percent * len(x | y)
        ]
        for a, x in shingles.items()
    }
    labels = reference_connected_components(shingles, adjacency)
    return {
        a: dict(
            doc_id=a,
            n_shingles=len(shingles[a]),
            component_id=labels[a],
            n_links=len(adjacency[a]),
        )
        for a in shingles
    }


def assert_groups_match(
    groups_df, texts: dict[int, str | None], rule: JaccardRule
) -> None:
    expected = brute_force_groups(texts, rule)
    assert collect_by_id(groups_df) == {
        doc_id: {name: row[name] for name in groups_df.columns}
        for doc_id, row in expected.items()
    }


def generate_near_duplicates(rng: Random) -> list[str]:
    """Generate star- and chain-shaped clusters with similarities above and below the threshold. Some share a footer."""
    texts = []
    for cluster_id in range(12):
        variants = [
            [f"w{rng.randrange(500)}" for _ in range(rng.choice([8, 30, 60, 150]))]
        ]
        for _ in range(rng.choice([2, 8, 40])):
            words = list(variants[0 if cluster_id % 2 else -1])
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randrange(2)] = [
                    f"w{rng.randrange(500)}"
                ] * rng.randrange(2)
            variants.append(words)
        texts += [
            " ".join(words) + " all rights to this are reserved" * (cluster_id % 3)
            for words in variants
        ]
    return rng.sample(texts, len(texts))


@pytest.mark.usefixtures("small_tiles")
@pytest.mark.parametrize(
    ("rule", "count_links"), [(JaccardRule(), False), (JaccardRule(2, 65, 1), True)]
)
def test_near_duplicates_and_edge_cases_match_brute_force(spark, rule, count_links):
    long_text = " ".join(map(str, range(40_000)))
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "É",
        "é",
        "a\xa0b",
        "x x x x x x x",
        "x x x x x",
        long_text,
        long_text + " end",
    ]
    threshold_pair = ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9"]
    texts = [
        *generate_near_duplicates(Random(rule.percent)),
        *edge_cases,
        *threshold_pair,
    ]
    assert_groups_match(
        group_similar_documents(create_documents_df(spark, texts), rule, count_links),
        dict(enumerate(texts)),
        rule,
    )


def test_near_duplicates_and_pages_sharing_only_a_template_skip_tiled_comparison(
    spark, monkeypatch
):
    tiled_row_counts = []
    compare_in_tiles = jaccard.compare_in_tiles

    def compare_in_tiles_spy(rows, *args, **kwargs):
        tiled_row_counts.append(rows.count())
        return compare_in_tiles(rows, *args, **kwargs)

    monkeypatch.setattr(jaccard, "compare_in_tiles", compare_in_tiles_spy)
    words = [f"w{i}" for i in range(200)]
    near_duplicates = [
        " ".join([*words[: i % 200], f"own{i}", *words[i % 200 :]]) for i in range(600)
    ]
    pages = [
        " ".join(f"template{n}" if n < 170 else f"page{page}-{n}" for n in range(200))
        for page in range(100)
    ]
    docs = create_documents_df(spark, [None, *near_duplicates, *pages])
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and sorted(collect_by_id(deduplicated_df)) == [0, 1, *range(601, 701)]
        and tiled_row_counts == [0]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_documents(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, tiny_dir):
    texts = dict(
        load_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    assert_groups_match(
        queries.document_duplicates(spark, tiny_dir), texts, JaccardRule()
    )


def test_larger_sample_matches_duckdb(spark, small_dir):
    expected = query_duckdb(small_dir, queries.DOCUMENT_DUPLICATES_SQL)
    assert expected["doc_id"] != expected["component_id"]
    assert_same_rows(queries.document_duplicates(spark, small_dir), expected)
