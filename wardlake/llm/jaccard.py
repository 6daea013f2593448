"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, two similar sets must share one of their first few shingles, their
*prefix*. This holds for every ordering, so only pairs that pass all the filters need to be verified
(Rong et al., "Efficient and scalable processing of string similarity join", TKDE 2013).

1. **Hash ordering** needs no statistics. A document is pruned if too few of its prefix shingles appear
   in the prefixes of other texts. This prunes most documents, and exact duplicates are collapsed to one.
2. **Frequency ordering**, rarest first, uses exact counts over the remaining documents to generate candidates.
3. **Seeded hash orderings** and set sizes filter the candidates, and the remainder are verified exactly.

Near-duplicate groups are never expanded into all pairs. Each document is first compared with one
*anchor*, the candidate with the lowest fraction of unique shingles. Documents that match the same anchor
need not be compared with each other. All other candidates are compared in bounded tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct

from wardlake.functions.sql import aggregate, derive, aliased_columns
from wardlake.llm.batches import (
    concatenated_ranges,
    lengths_to_offsets,
    pack_lists,
    iter_text_batches,
    unpack_lists,
)
from wardlake.llm.links import (
    LINKS_SCHEMA,
    find_exact_duplicates,
    assign_components,
    summarise_links,
)
from wardlake.llm.rows import shuffle_hash_join, deduplicate_by_id, with_group_first
from wardlake.llm.tiles import JoinSide, compare_in_tiles, balanced_block_size
from wardlake.workspace import materialize, materialize_with_count

# Extend the hash-ordered prefix slightly, so that a shared footer alone is not enough to pass the filter.
_OVERLAP_PER_EXTRA_PROBE = 10
_SLICE_BYTES = 2**22
_SHINGLES_PER_ROW = 1024
_MAX_MATRIX_ELEMENTS = 2**22


@dataclass(frozen=True)
class JaccardRule:
    """Match rule requiring at least ``percent`` percent Jaccard similarity over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80
    scrambled_orders: int = 2

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1 and percent between 1 and 100")

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum overlap required to match, which is also the minimum size of a matching set."""
        return f"(({size} * {self.percent}L + 99) DIV 100)"

    def prefix_length(self, size: str) -> str:
        """Return SQL for the prefix length: the set size minus the minimum overlap, plus one."""
        return f"({size} - {self.least_overlap(size)} + 1)"

    def is_met[Number](
        self, overlap: Number, size: Number, other_size: Number
    ) -> Number:
        """Check whether two sets meet the similarity threshold. Accepts Spark columns or NumPy arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_similar_documents(
    docs: DataFrame, rule: JaccardRule = JaccardRule(), count_links: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

    Text is split on ASCII whitespace, with A to Z lowercased. Text shorter than the shingle width forms a single
    shingle. Null text or text without words has no shingles and no links. Shingles are compared by 64-bit hash.
    Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other columns are
    ignored. Long texts are not truncated, and empty input produces empty output.

    ``count_links`` adds ``n_links``, the number of directly linked documents. It disables the anchor
    optimization, making the cost quadratic in the size of the largest near-duplicate group.
    """
    texts = deduplicate_by_id(docs, "doc_id").selectExpr("bigint(doc_id) AS id", "text")
    copies = find_exact_duplicates(
        texts.where(r"text RLIKE r'[^\x20\x09-\x0D]'"), "text"
    )
    sets_df = _build_shingle_sets(texts, copies, rule)
    profiles_df, profile_count = materialize_with_count(
        _build_prefix_profiles(sets_df.where("may_link").drop("may_link"), rule)
    )

    anchor_groups_df = materialize(
        _assign_anchor_groups(profiles_df, rule, settle=not count_links)
    )
    links_df = compare_in_tiles(
        materialize(
            shuffle_hash_join(
                profiles_df, _route_candidates(anchor_groups_df, rule), "id"
            )
        ),
        lambda left, right: summarise_links(
            _compute_link_matrix(left, right, rule), left, right
        ),
        LINKS_SCHEMA,
        balanced_block_size(profiles_df, profile_count),
        load=f"greatest(1, size / {_SHINGLES_PER_ROW})",
    )
    anchor_links_df = anchor_groups_df.where("party.settled").selectExpr(
        "explode(array(id, party.anchor))", "0L", "party.anchor"
    )
    components_df = assign_components(
        copies, materialize(links_df.union(anchor_links_df))
    )

    columns = [
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(component_id, id) AS component_id",
    ]
    if count_links:
        columns.append("coalesce(n_links, 0) AS n_links")
    return sets_df.join(components_df, "id", "left").selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each group from `group_similar_documents`, unchanged."""
    duplicate_ids_df = materialize(
        group_similar_documents(docs, rule)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    packed_df = deduplicate_by_id(docs, "doc_id").selectExpr(
        "doc_id", "struct(*) AS doc"
    )
    return packed_df.join(duplicate_ids_df, "doc_id", "left_anti").select("doc.*")


def _build_shingle_sets(
    texts: DataFrame, copies: DataFrame, rule: JaccardRule
) -> DataFrame:
    """Materialize each document's ``id`` and ``size``, with ``shingles`` only for originals flagged ``may_link``.

    For two similar sets, extending both prefixes by k positions guarantees k more shared shingles
    (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012). A set therefore passes only if its
    extended prefix shares as many shingles with other texts as its smallest possible match would require.
    """

    def probe_count_sql(size: str) -> str:
        return (
            f"int(least({size}, {rule.prefix_length(size)} + {extra_probes_sql(size)}))"
        )

    def extra_probes_sql(size: str) -> str:
        return f"(({rule.least_overlap(size)} - 1) DIV {_OVERLAP_PER_EXTRA_PROBE})"

    size = "size(shingles)"
    shingles = _shingles_column(rule.words).alias("shingles")
    probes_df = texts.select("id", shingles).selectExpr(
        "id", f"explode(slice(shingles, 1, {probe_count_sql(size)})) AS shingle"
    )
    doc_freq_df = aggregate(probes_df, ["shingle"], id="min(id)", copies="count(*)")
    # A probed shingle is unique to one text if its frequency equals the copy count of its lowest-id document.
    unique_counts_df = aggregate(doc_freq_df, ["id", "copies"], lonely="count(*)")
    originals_df = materialize(
        copies.where("id = original").join(unique_counts_df, ["id", "copies"], "left")
    )

    shingled_df = shuffle_hash_join(texts, originals_df, "id", "left").select(
        "id", "copies", "lonely", shingles
    )
    has_min_overlap = f"{probe_count_sql(size)} - coalesce(lonely, 0) > {extra_probes_sql(rule.least_overlap(size))}"
    flagged_df = derive(
        shingled_df,
        size=f"bigint({size})",
        may_link=f"copies IS NOT NULL AND {has_min_overlap}",
    )
    return materialize(
        derive(flagged_df, shingles="IF(may_link, shingles, NULL)").drop("lonely")
    )


def _shingles_column(width: int) -> Column:
    @arrow_udf("array<bigint>")
    def shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _hash_shingles(texts, width)
                for texts in iter_text_batches(batch, _SLICE_BYTES)
            )

    return shingles_udf("text")


def _hash_shingles(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct shingle hashes of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    words = tokens.flatten().filter(is_word).dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)

    # Zero-pad each text to complete a short text's only shingle and stop shingles from spanning texts.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concatenated_ranges(starts[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    signed_hashes = hashes.view(np.int64)
    keep_mask = np.zeros(len(hashes), bool)
    for start, stop in zip(
        starts[:-1].tolist(), (starts[:-1] + shingle_counts).tolist(), strict=True
    ):
        signed_hashes[start:stop].sort()
        keep_mask[start:stop] = True
    keep_mask[1:] &= (signed_hashes[1:] != signed_hashes[:-1]) | ~keep_mask[:-1]
    return pack_lists(signed_hashes[keep_mask], np.add.reduceat(keep_mask, starts[:-1]))


def _build_prefix_profiles(sets_df: DataFrame, rule: JaccardRule) -> DataFrame:
    """Compute ``shared`` shingles and ``prefixes`` (frequency ordering first) for each set that can still match.

    Shingles unique to one set sort first in every ordering. They cannot match, so they are omitted
    and the prefixes are shortened accordingly.
    """
    postings_df = sets_df.selectExpr("id", "explode(shingles) AS shingle")
    doc_freq_df = materialize(
        aggregate(postings_df, ["shingle"], holders="count(*)").where("holders > 1")
    )
    sorted_by_frequency = "sort_array(collect_list(struct(holders, shingle))).shingle"
    shared_df = aggregate(
        shuffle_hash_join(postings_df, doc_freq_df, "shingle"),
        ["id"],
        shared=sorted_by_frequency,
    )
    shared_df = shuffle_hash_join(shared_df, sets_df.drop("shingles"), "id")

    prefix_length = f"int({rule.prefix_length('size')} - (size - size(shared)))"
    seeded_orderings = [
        f"sort_array(transform(shared, s -> xxhash64(s, {seed})))"
        for seed in range(rule.scrambled_orders)
    ]
    prefixes = ", ".join(
        f"slice({ordering}, 1, {prefix_length})"
        for ordering in ["shared", *seeded_orderings]
    )
    return derive(
        shared_df.where(f"{prefix_length} > 0"), prefixes=f"array({prefixes})"
    )


def _assign_anchor_groups(
    profiles_df: DataFrame, rule: JaccardRule, settle: bool
) -> DataFrame:
    """Assign an anchor group (``party``) to each set that has a candidate.

    The struct holds the ``anchor`` id and ``settled``, which is true if ``settle`` is on and the set matches its anchor.
    """
    postings_df = profiles_df.selectExpr(
        "id", "1 - size(shared) / size AS oddness", "explode(prefixes[0]) AS shingle"
    )
    candidates_df = with_group_first(
        postings_df, ["shingle"], "struct(oddness, id)"
    ).where("group_size > 1")
    anchors_df = aggregate(candidates_df, ["id"], anchor="min(group_first).id")
    pairs_df = shuffle_hash_join(profiles_df, anchors_df, "id").join(
        profiles_df.selectExpr("id AS anchor", "struct(*) AS other"), "anchor"
    )

    all_prefixes_overlap = expr(
        "array_min(zip_with(prefixes, other.prefixes, (a, b) -> size(array_intersect(a, b)))) > 0"
    )
    overlap = expr("bigint(size(array_intersect(shared, other.shared)))")
    meets_threshold = rule.is_met(overlap, col("size"), col("other.size"))
    anchor_group = struct(
        "anchor",
        (lit(settle) & all_prefixes_overlap & meets_threshold).alias("settled"),
    )
    return pairs_df.select(
        "id",
        "size",
        anchor_group.alias("party"),
        *aliased_columns(prefix="prefixes[0]", shared_count="size(shared)"),
    )


def _route_candidates(anchor_groups_df: DataFrame, rule: JaccardRule) -> DataFrame:
    """Route each set to one ``cell`` per anchor group containing a candidate, skipping its own group if ``settled``.

    Positional filtering: overlap is limited to the shingles from the first shared one onward, so each position
    bounds the size of a matching set (``reach``). This avoids comparing pages that share only a template.
    """
    exploded_df = anchor_groups_df.selectExpr(
        "id", "size", "party", "shared_count", "posexplode(prefix) AS (place, shingle)"
    )
    postings_df = derive(
        exploded_df,
        reach=f"(shared_count - place) * {100 + rule.percent}L DIV {rule.percent} - size",
    )
    group_stats_df = aggregate(
        postings_df,
        ["shingle", "party"],
        smallest="min(size)",
        farthest="max(reach)",
        members="count(*)",
    )
    candidates_df = postings_df.join(
        materialize(group_stats_df.withColumnRenamed("party", "other")), "shingle"
    ).where(
        "(party <> other OR NOT party.settled AND members > 1) AND reach >= smallest AND farthest >= size"
    )
    cell_expr = (
        "struct(least(party, other) AS one, greatest(party, other) AS two) AS cell"
    )
    side_expr = f"CASE WHEN party < other THEN {JoinSide.LEFT} WHEN party > other THEN {JoinSide.RIGHT} ELSE {JoinSide.BOTH} END AS side"
    return candidates_df.selectExpr("id", cell_expr, side_expr).distinct()


def _compute_link_matrix(
    left: pa.Table, right: pa.Table, rule: JaccardRule
) -> np.ndarray:
    """Apply the size and prefix filters to a tile, then verify the rows and columns that still have candidates."""
    left_sizes = np.asarray(left["size"])[:, None]
    right_sizes = np.asarray(right["size"])[None, :]
    candidates = rule.is_met(
        np.minimum(left_sizes, right_sizes), left_sizes, right_sizes
    )
    if left is right:
        candidates = np.triu(candidates, 1)
    for ordering in range(1 + rule.scrambled_orders):
        if candidates.any():
            candidates &= (
                _intersection_sizes(
                    *(
                        pc.list_element(block["prefixes"], ordering)
                        for block in (left, right)
                    )
                )
                > 0
            )

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    overlaps = np.zeros(candidates.shape, np.int64)
    if len(rows):
        overlaps[np.ix_(rows, columns)] = _intersection_sizes(
            left["shared"].take(rows), right["shared"].take(columns)
        )
    return candidates & rule.is_met(overlaps, left_sizes, right_sizes)


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes between left and right sets by multiplying binary incidence matrices."""
    (left_values, left_sizes), (right_values, right_sizes) = unpack_lists(
        left
    ), unpack_lists(right)
    distinct, value_ids = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    set_ids = np.repeat(
        np.arange(len(left) + len(right)), np.concatenate([left_sizes, right_sizes])
    )
    in_left, in_right = (
        np.bincount(ids, minlength=len(distinct)) > 0
        for ids in np.split(value_ids, [len(left_values)])
    )
    in_both = in_left & in_right
    set_ids = set_ids[in_both[value_ids]]
    column_ids = (np.cumsum(in_both) - 1)[value_ids[in_both[value_ids]]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    column_count = int(in_both.sum())
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // (len(left) + len(right)))
    for start in range(0, column_count, chunk_size):
        in_chunk = (column_ids >= start) & (column_ids < start + chunk_size)
        incidence = np.zeros(
            (len(left) + len(right), min(chunk_size, column_count - start)), np.float32
        )
        incidence[set_ids[in_chunk], column_ids[in_chunk] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps
