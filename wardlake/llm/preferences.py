"""Format chosen/rejected conversation pairs for preference training in pure Spark SQL.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side are rendered
as a completion with a character-level loss mask. The texts are shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, derive, literal, evaluate_once
from wardlake.operators.sequences import ScanFrame, Sequences, scan_sum
from wardlake.workspace import materialize

# Maximum turns per row. Longer conversations are split across rows to bound the memory a task needs.
TURNS_PER_PART = 1024

# Sort keys for the messages in a conversation. They stay small regardless of text length.
_ORDER = {
    "turn": "turn",
    "speaker": "said.role",
    "opening": "left(said.text, 16)",
    "hash": "xxhash64(said)",
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each message as ``before_role``, role, ``after_role``, text, ``end`` and ``separator``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, messages: str) -> str:
        """Build SQL that renders an array of messages as text."""
        parts = (
            f"{literal(self.before_role)}, m.role, {literal(self.after_role)}, m.text"
        )
        return f"array_join(transform({messages}, m -> concat({parts}, {literal(self.end + self.separator)})), '')"

    def mask(self, messages: str) -> str:
        """Build SQL for the loss mask: spans of `render` output covering ``trained_role`` texts and end markers."""
        start = (
            f"done.chars + length(m.role) + {len(self.before_role + self.after_role)}"
        )
        end = f"{start} + length(m.text) + {len(self.end)}"
        spans = f"array_append(done.spans, struct({start} AS start, {end} AS end))"
        return f"""aggregate(
            {messages},
            struct(0 AS chars, CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>) AS spans),
            (done, m) -> struct(
                {end} + {len(self.separator)} AS chars,
                IF(m.role = {literal(self.trained_role)}, {spans}, done.spans) AS spans),
            done -> done.spans)"""


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``, keyed by ``conv_id``.

    Returns ``conv_id``, ``part``, ``prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected`` and
    ``rejected_mask``. Each mask lists end-exclusive spans of its completion in code points; the prompt is
    excluded from the loss. A pair is one row with ``part`` 0 unless it exceeds `TURNS_PER_PART` turns, in which
    case each full text is the concatenation of its parts and mask offsets are relative to their part.

    Identical conversations have empty completions, and unmatched ones have an empty prompt. Null text is treated
    as empty, null roles default to ``missing_role``, and null turns sort first. Messages within a turn are sorted
    by role and text prefix. Duplicate rows and rows with a null ``conv_id`` are dropped, and other
    columns are ignored. Long texts are rendered in full, and empty inputs give an empty result.
    """
    payload = f"struct(coalesce(role, {literal(template.missing_role)}) AS role, coalesce(text, '') AS text) AS said"
    columns = ["conv_id", "bigint(turn) AS turn", payload]
    turns = chosen.selectExpr(*columns, "true AS is_chosen").union(
        rejected.selectExpr(*columns, "false")
    )
    message = f"struct({', '.join(_ORDER)}, said)"
    pairs = aggregate(
        _with_parts(derive(turns.where("conv_id IS NOT NULL"), **_ORDER)),
        ["conv_id", "part"],
        good=f"sort_array(collect_set(IF(is_chosen, {message}, NULL))).said",
        bad=f"sort_array(collect_set(IF(is_chosen, NULL, {message}))).said",
    )

    preceding = "OVER (PARTITION BY conv_id ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    comparisons = pairs.selectExpr("conv_id", "part", "good = bad AS agrees")
    diverged_parts = (
        derive(comparisons, parted=f"NOT bool_and(agrees) {preceding}")
        .where("parted")
        .drop("agrees")
    )
    first_difference = "array_position(array_append(zip_with(good, bad, (a, b) -> a <=> b), false), false)"
    joined = pairs.join(diverged_parts, ["conv_id", "part"], "left")
    with_prefix_length = derive(
        joined, shared=evaluate_once(f"IF(parted, 0, int({first_difference}) - 1)")
    )

    chosen_suffix = "slice(good, shared + 1, size(good))"
    rejected_suffix = "slice(bad, shared + 1, size(bad))"
    return with_prefix_length.selectExpr(
        "conv_id",
        "part",
        "shared AS prompt_turns",
        f"{template.render('slice(good, 1, shared)')} AS prompt",
        f"{template.render(chosen_suffix)} AS chosen",
        f"{template.mask(chosen_suffix)} AS chosen_mask",
        f"{template.render(rejected_suffix)} AS rejected",
        f"{template.mask(rejected_suffix)} AS rejected_mask",
    )


def _with_parts(turns: DataFrame) -> DataFrame:
    """Add each message's ``part`` index. Only conversations longer than `TURNS_PER_PART` need row numbering."""
    group_keys = ["conv_id", "is_chosen"]
    message_counts = aggregate(turns, group_keys, messages="count(*)")
    multipart_ids = materialize(
        message_counts.where(f"messages > {TURNS_PER_PART}").select("conv_id")
    )
    sequences = Sequences.of(
        turns.join(multipart_ids, "conv_id", "left_semi").distinct(),
        group_keys,
        list(_ORDER),
    )
    numbered_turns = sequences.scan(part=scan_sum("1", ScanFrame.BEFORE)).rows
    single_part_turns = derive(
        turns.join(multipart_ids, "conv_id", "left_anti"), part="0L"
    )
    return single_part_turns.unionByName(
        derive(numbered_turns, part=f"part DIV {TURNS_PER_PART}")
    )
