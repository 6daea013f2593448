"""Remove repeated runs of lines from a corpus by winnowing line hashes, keeping the first occurrence.

A run of consecutive lines *qualifies* if it has at least ``min_lines`` lines or ``min_chars`` characters.

1. **Winnow.** Each line's window is the shortest qualifying run starting there, and its minimum line
   hash is a fingerprint. Every qualifying run contains a window, so all its occurrences share a fingerprint
   (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003).
2. **Join** positions on their fingerprint and drop those without a match.
3. **Extend** each match in both directions into the qualifying runs of up to ``min_lines`` lines around
   it. Extensions are grouped by hash rather than compared pairwise, so a line that appears in every
   document costs no more than a rare one. Overlapping extensions cover longer runs.
4. **Delete** every extension that duplicates an earlier one.

Boilerplate can be too short to qualify, so its occurrence count distinguishes it from coincidental repeats.

All steps use Spark SQL, and all but the last operate on hashes instead of text.
"""

from pyspark.sql import DataFrame

from wardlake.functions.sql import aggregate, identifier, aliased_columns
from wardlake.llm.rows import (
    shuffle_hash_join,
    integers,
    let,
    deduplicate_by_id,
    with_group_first,
)
from wardlake.workspace import materialize


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    boilerplate_copies: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every qualifying run of lines that also starts at an earlier ``(doc_id, line)``.

    Adds or overwrites ``removed_lines`` with the sorted, zero-based numbers of the removed lines. Other
    columns are preserved. Lines are split on LF and compared after trimming spaces, tabs and CRs.
    Blank lines are skipped when forming runs and are never removed. Null or empty texts and empty tables
    pass through unchanged. Rows are deduplicated by ``doc_id``, and null IDs are dropped. Long texts
    are searched in full, including for repeats within the same text.

    A line with at least ``boilerplate_copies`` occurrences is kept only at the first, regardless of its length.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be at least 1")
    docs = deduplicate_by_id(docs, "doc_id")
    hashed_docs = materialize(
        docs.selectExpr("doc_id", f"{_hashed_lines('text')} AS lines")
    )

    fingerprints = hashed_docs.selectExpr(
        "doc_id", f"inline({_winnow_fingerprints(min_lines, min_chars)})"
    )
    matches = with_group_first(
        fingerprints, ["fingerprint"], "struct(doc_id, place)"
    ).where("group_size > 1")
    anchors = shuffle_hash_join(
        hashed_docs,
        aggregate(matches, ["doc_id"], anchors="collect_list(place)"),
        "doc_id",
    )
    extensions = materialize(
        anchors.selectExpr("doc_id", f"inline({_extend_anchors(min_lines, min_chars)})")
    )
    run_start = "struct(doc_id, numbers[0] AS number)"
    duplicates = with_group_first(extensions, ["hash", "check"], run_start).where(
        f"group_first < {run_start}"
    )
    if boilerplate_copies is not None:
        duplicates = duplicates.select("doc_id", "numbers").union(
            _find_boilerplate(hashed_docs, boilerplate_copies)
        )
    removals = aggregate(
        duplicates,
        ["doc_id"],
        removed="sort_array(array_distinct(flatten(collect_list(numbers))))",
    )

    joined = shuffle_hash_join(
        docs.selectExpr("doc_id", "struct(*) AS doc"), removals, "doc_id", "left"
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    deduped_text = let(
        "lines", r"split(doc.text, '\n')", rf"array_join({retained_lines}, '\n')"
    )
    columns = {name: f"doc.{identifier(name)}" for name in docs.columns}
    columns |= {
        "text": f"IF(removed IS NULL, doc.text, {deduped_text})",
        "removed_lines": "coalesce(removed, array())",
    }
    return joined.select(*aliased_columns(**columns))


def _find_boilerplate(hashed_docs: DataFrame, min_occurrences: int) -> DataFrame:
    """Return all but the first occurrence of each line that appears at least ``min_occurrences`` times."""
    position = "struct(doc_id, number)"
    lines = with_group_first(
        hashed_docs.selectExpr("doc_id", "inline(lines)"), ["hash", "check"], position
    )
    duplicates = lines.where(
        f"group_size >= {min_occurrences} AND group_first < {position}"
    )
    return duplicates.selectExpr("doc_id", "array(number) AS numbers")


def _hashed_lines(text_expr: str) -> str:
    """Build SQL for the line number, length and two independent hashes of each non-blank line."""
    trimmed = rf"transform(split(coalesce({text_expr}, ''), '\n'), line -> btrim(line, ' \t\r'))"
    line_struct = "struct(number AS number, length(line) AS chars, xxhash64(line) AS hash, xxhash64(1, line) AS check)"
    return f"filter(transform({trimmed}, (line, number) -> {line_struct}), line -> line.chars > 0)"


def _long_run_ends(start: str, min_end: str, min_lines: int, min_chars: int) -> str:
    """Build SQL for the end positions of qualifying runs of at most ``min_lines`` lines from ``start``.

    Only positions at or after ``min_end`` are included.
    """
    ends = integers(min_end, f"least({start} + {min_lines}, size(lines))")
    char_count = f"aggregate(sequence({start}, stop), 0, (total, inside) -> total + lines[inside].chars)"
    return f"filter({ends}, stop -> stop - {start} + 1 = {min_lines} OR {char_count} >= {min_chars})"


def _winnow_fingerprints(min_lines: int, min_chars: int) -> str:
    """Build SQL for the distinct ``(fingerprint, place)`` of all windows, breaking ties by leftmost position."""
    window = f"sequence(origin, get({_long_run_ends('origin', 'origin', min_lines, min_chars)}, 0))"
    argmin = f"array_min(transform({window}, place -> struct(lines[place].hash AS hash, place AS place))).place"
    positions = f"array_distinct(array_compact(transform({integers('0', 'size(lines)')}, origin -> {argmin})))"
    return f"transform({positions}, place -> struct(lines[place].hash AS fingerprint, place AS place))"


def _extend_anchors(min_lines: int, min_chars: int) -> str:
    """Build SQL for the distinct qualifying runs around ``anchors``, each with two hashes and its line ``numbers``."""
    # Encode each run as a single integer because array_distinct is quadratic on structs.
    ends = _long_run_ends("origin", "anchor", min_lines, min_chars)
    origin_runs = (
        f"transform({ends}, stop -> bigint(origin) * {min_lines} + stop - origin)"
    )
    anchor_runs = f"flatten(transform(sequence(greatest(anchor - {min_lines - 1}, 0), anchor), origin -> {origin_runs}))"
    packed_runs = (
        f"array_distinct(flatten(transform(anchors, anchor -> {anchor_runs})))"
    )
    run = f"transform(sequence(0, packed % {min_lines}), step -> lines[int(packed DIV {min_lines} + step)])"
    run_struct = "struct(xxhash64(run.hash) AS hash, xxhash64(run.check) AS check, run.number AS numbers)"
    return f"transform({packed_runs}, packed -> {let('run', run, run_struct)})"
