"""Mix sources to target weights using Pareto order sampling in pure Spark SQL.

Each source is assigned a target word count, and all its documents are repeated
``floor(target / source_size)`` times. To fill the remainder, each document is given an inclusion
probability and ranked by random odds divided by its inclusion odds (Rosén, "On
sampling with probability proportional to size", 1997). The sample is a prefix of that ranking with a
fixed word count, because lengths vary too much for a fixed document count to meet a target.

Neither the list of sources nor the documents of a source are ever collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, derive, double, null_safe_join, literal
from wardlake.llm.rows import shuffle_hash_join, deduplicate_by_id
from wardlake.operators.sequences import ScanFrame, Sequences, scan_sum
from wardlake.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Within a source, inclusion probability grows logarithmically with length, so stubs are sampled less often.
DEFAULT_SAMPLING_WEIGHT = "ln(1 + size)"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id``, ``source`` and ``size``, the word count (0 for null text).

    Rows are deduplicated by ``doc_id``, and null IDs are dropped. Long texts are
    counted in full, and other columns are ignored.
    """
    size_expr = (
        f"bigint(regexp_count(coalesce(text, ''), {literal(WORD_PATTERN)})) AS size"
    )
    return materialize(
        deduplicate_by_id(docs, "doc_id").selectExpr("doc_id", "source", size_expr)
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, in code point order with nulls last."""
    sources = derive(sizes.select("source").distinct(), unnamed="source IS NULL")
    numbered = (
        Sequences.of(sources, [], ["unnamed", "source"])
        .scan(number=scan_sum("1", ScanFrame.BEFORE))
        .rows
    )
    return numbered.selectExpr(
        "source",
        f"array({', '.join(map(double, cycle))})[number % {len(cycle)}] AS weight",
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return a materialized table of each ``source`` with its ``source_size`` and ``target``, both in words.

    The budget, ``fraction`` of the total word count, is allocated by ``weight``. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed by weight. Null is treated as a regular
    source. A source with no positive weight gets a zero target, and one with several weights uses the maximum.
    """
    sources = null_safe_join(
        aggregate(sizes, ["source"], source_size="sum(size)"),
        aggregate(
            weights.where("weight > 0"), ["source"], weight="double(max(weight))"
        ),
        ["source"],
        "left",
    )
    sources = materialize(derive(sources, ceiling=f"{max_copies} * source_size"))
    budget = fraction * sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]

    # Water-filling: sources saturate in order of ceiling / weight. Assuming only the preceding sources are saturated
    # gives a lower bound on the level (words per unit weight), which is exact for the first unsaturated source.
    weighted = derive(sources.where("weight IS NOT NULL"), full_at="ceiling / weight")
    scanned = Sequences.of(weighted, [], ["full_at", "source"], like=weighted).scan(
        full_words=scan_sum("ceiling", ScanFrame.BEFORE),
        open_weight=scan_sum("weight", ScanFrame.ONWARD),
    )
    level = scanned.rows.selectExpr(
        f"coalesce(max(({double(budget)} - full_words) / open_weight), 0)"
    ).first()[0]
    target_expr = (
        f"least(double(ceiling), {double(level)} * coalesce(weight, 0)) AS target"
    )
    return materialize(sources.selectExpr("source", "source_size", target_expr))


def pareto_sample(
    sizes: DataFrame,
    targets: DataFrame,
    merit: str = DEFAULT_SAMPLING_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's ``copies`` and sampled word count, ``taken``. Deterministic for a given ``seed``.

    Within a source, inclusion probabilities are proportional to the sampling weight ``merit``, an SQL expression
    over the columns of ``sizes`` that must be positive for every document with words. Each source deviates from
    its target by at most half a document. Documents without words are included only in full repeats of their
    source. Rank ties are broken by ascending ``doc_id``.
    """
    docs = null_safe_join(
        sizes.selectExpr("doc_id", "source", "size", f"{merit} AS merit"),
        targets,
        ["source"],
    )
    docs = derive(
        docs, copies="int(coalesce(floor(try_divide(target, source_size)), 0))"
    )
    docs = materialize(derive(docs, rest="target - copies * source_size"))

    # Sum as decimal so the result does not depend on row order.
    normalizers = materialize(
        aggregate(
            docs, ["source"], mass="double(sum(CAST(merit * size AS DECIMAL(32, 6))))"
        )
    )
    draws = derive(
        null_safe_join(docs, normalizers, ["source"]),
        inclusion="least(1D, coalesce(try_divide(rest * merit, mass), 0D))",
        uniform=f"(shiftrightunsigned(xxhash64(doc_id, {seed}), 12) + 0.5D) / {2**52}D",
    )
    ranked = derive(
        draws,
        rank="coalesce(try_divide(uniform / (1 - uniform) * (1 - inclusion), inclusion), 1E308D)",
    )

    # The prefix within budget leaves a shortfall smaller than the next document, which may be very long.
    # Fill it in a second pass that prioritizes the remaining documents short enough to fit.
    first_pass = _with_preceding_word_count(ranked, ["rank", "doc_id"], "size")
    first_pass = materialize(
        derive(first_pass, fits="size > 0 AND before + size <= rest").drop("before")
    )
    shortfalls = materialize(
        aggregate(first_pass, ["source"], gap="max(rest) - sum(IF(fits, size, 0))")
    )
    candidates = derive(
        null_safe_join(first_pass, shortfalls, ["source"]), too_long="size > gap"
    )
    second_pass = _with_preceding_word_count(
        candidates, ["too_long", "rank", "doc_id"], "IF(fits, 0, size)"
    )
    plan = derive(
        second_pass, copies="copies + int(fits OR size > 0 AND before + size / 2 < gap)"
    )
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document with its number of ``copies`` in the mix. Empty input gives an empty plan.

    ``weights`` is a table of ``source`` and ``weight``, or a sequence for `assign_cyclic_weights`. See
    `compute_document_sizes`, `compute_source_targets` and `pareto_sample` for the steps and edge cases.
    """
    sizes = compute_document_sizes(docs)
    weights = (
        weights
        if isinstance(weights, DataFrame)
        else assign_cyclic_weights(sizes, weights)
    )
    return pareto_sample(
        sizes, compute_source_targets(sizes, weights, fraction, max_copies), seed=seed
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document, unchanged, according to its ``copies`` in ``plan``."""
    doc_structs = deduplicate_by_id(docs, "doc_id").selectExpr(
        "doc_id", "struct(*) AS doc"
    )
    selected = plan.where("copies > 0").select("doc_id", "copies")
    return shuffle_hash_join(doc_structs, selected, "doc_id").selectExpr(
        "inline(array_repeat(doc, copies))"
    )


def _with_preceding_word_count(
    docs: DataFrame, order_by: Sequence[str], word_count_expr: str
) -> DataFrame:
    return (
        Sequences.of(docs, ["source"], order_by)
        .scan(before=scan_sum(word_count_expr, ScanFrame.BEFORE))
        .rows
    )
