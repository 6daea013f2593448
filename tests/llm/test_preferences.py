"""Tests for preference pair formatting. All chat turns are synthetic."""

from random import Random

from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    with_conflicting_columns,
)
from wardlake.llm import preferences
from wardlake.llm.preferences import format_preferences
from wardlake.session import create_local_dataframe


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "conv_id bigint, turn int, role string, text string"
        )
    )


def render_chatml(messages) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_formats_random_pairs_across_parts(spark, monkeypatch):
    monkeypatch.setattr(preferences, "TURNS_PER_PART", 3)
    rng = Random(7)

    def generate_messages():
        texts = ["", "yes", "😀 é\n", "<|im_end|>"]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randrange(7))
        ]

    prompts = [[("system", "be brief"), *generate_messages()] for _ in range(150)]
    pairs = [
        (prompt + generate_messages(), prompt + generate_messages())
        for prompt in prompts
    ]
    sides = [
        [
            (n, turn * (side + 1), *message)
            for n, pair in enumerate(pairs)
            for turn, message in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    formatted_df = format_preferences(
        *(create_turns_df(spark, rng.sample(rows, len(rows))) for rows in sides)
    )
    assert_no_python_udfs(formatted_df)

    rows = formatted_df.orderBy("part").collect()
    for conv_id, pair in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_len = max(
            count
            for count in range(min(map(len, pair)) + 1)
            if pair[0][:count] == pair[1][:count]
        )
        assert sum(part.prompt_turns for part in parts) == prefix_len
        assert "".join(part.prompt for part in parts) == render_chatml(
            pair[0][:prefix_len]
        )
        for name, side in zip(["chosen", "rejected"], pair, strict=True):
            assert "".join(part[name] for part in parts) == render_chatml(
                side[prefix_len:]
            )
            masked = [
                part[name][start:end]
                for part in parts
                for start, end in part[f"{name}_mask"]
            ]
            assert masked == [
                f"{text}<|im_end|>"
                for role, text in side[prefix_len:]
                if role == "assistant"
            ]


def test_handles_edge_case_turns(spark):
    long_text = "long " * 300_000
    shared = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (None, 0, "user", "no id"),
    ]
    chosen = [*shared, *shared, (2, 5, "assistant", long_text)]
    rejected = [*shared, (3, 0, "user", "alone")]
    actual = collect_by_id(
        format_preferences(
            create_turns_df(spark, chosen), create_turns_df(spark, rejected)
        ),
        "conv_id",
    )
    assert {
        n: (row["prompt"], row["chosen"], row["rejected"]) for n, row in actual.items()
    } == {
        1: (render_chatml([("unknown", ""), ("user", "a"), ("user", "b")]), "", ""),
        2: ("", render_chatml([("assistant", long_text)]), ""),
        3: ("", "", render_chatml([("user", "alone")])),
    }


def test_splits_long_conversation_with_tied_turn_numbers(spark):
    turns_df = create_turns_df(
        spark, [(1, 0, "assistant", str(i)) for i in range(2500)]
    )
    parts_df = format_preferences(turns_df, turns_df).select("part", "prompt_turns")
    assert sorted(parts_df.collect()) == [(0, 1024), (1, 1024), (2, 452)]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )
