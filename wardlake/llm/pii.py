"""Detect and redact PII, and co-occurring terms that could disclose it, in pure Spark SQL.

Email addresses, IP addresses, card numbers and phone numbers are detected by regex. Each distinct
value is a protected *entity*. Redacting it is not enough if another term, such as a rare name, identifies
it. The disclosure risk of a term t for an entity c is estimated from corpus document frequencies
(Sánchez and Batet, "C-sanitized", JASIST 2016):

    disclosure = PMI(c; t) / IC(c) = log(N n(t, c) / (n(t) n(c))) / log(N / n(c))

The score is 1 when the term only occurs with the entity. A term that reaches the threshold is
generalised to its stem if the stem's information content is too low to reach it, and removed otherwise.
All three counts are document-level. Term-entity pairs are pruned if the term is too common to
reach the threshold even with n(t, c) = n(c), and entities with identical document sets are scored once.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardlake.functions.sql import (
    aggregate,
    derive,
    double,
    literal,
    literals,
    matches,
    evaluate_once,
)
from wardlake.llm.rows import integers, let, deduplicate_by_id, with_group_first
from wardlake.workspace import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, replacement: STRING>>"

_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (checksum, part) -> checksum + IF(part > 9, part - 9, part))"""


class _PiiRecognizer(NamedTuple):
    """A regex, with SQL expressions that validate a match (``found``) and normalize it to an entity."""

    pattern: str
    is_valid: str
    entity: str


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long inputs.
PII_RECOGNIZERS = {
    "email": _PiiRecognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        "lower(found)",
    ),
    "ip": _PiiRecognizer(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        matches("found", rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        "found",
    ),
    "card": _PiiRecognizer(
        r"[0-9](?:[\x20-]?[0-9])++",
        let(
            "digits",
            _DIGITS,
            f"length(digits) >= 14 AND length(digits) <= 19 AND {_LUHN_SUM} % 10 = 0",
        ),
        _DIGITS,
    ),
    "phone": _PiiRecognizer(
        r"\+[0-9][\x20().0-9-]+[0-9]", matches(_DIGITS, "[0-9]{10,15}"), _DIGITS
    ),
}
_SPAN_ORDER = f"start, array_position(array({literals([*PII_RECOGNIZERS, 'generalised', 'removed'])}), kind)"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Criteria for redacting a term.

    The term must reach ``threshold`` and co-occur with an entity in at least ``min_documents`` documents,
    since a single co-occurrence may be chance. Positions within a document are ignored.
    """

    threshold: float = 0.8
    min_documents: int = 2
    stem_chars: int = 3


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact each document, returning its ``doc_id``, redacted ``spans`` and ``sanitised`` text.

    A span has a ``kind``, ``start`` and exclusive ``end`` in code points, and a ``replacement``. The kind is a
    key of `PII_RECOGNIZERS` for PII spans, which may overlap, or ``generalised`` or ``removed`` for terms.
    Spans are sorted by start, then by kind in that order. A disclosing term is redacted throughout each document
    that also contains its entity, and documents without entities are unchanged. Null text is treated as
    empty. Rows are deduplicated by ``doc_id``, null IDs are dropped, and other columns are ignored.
    Long texts are searched in full, and empty input gives an empty result.
    """
    texts = deduplicate_by_id(docs, "doc_id").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    pii_checks = [
        f"exists({_all_matches(rule.pattern)}, found -> {rule.is_valid})"
        for rule in PII_RECOGNIZERS.values()
    ]
    has_pii = f"IF(text RLIKE '[0-9@]', {' OR '.join(pii_checks)}, false)"
    pii_docs = materialize(texts.where(has_pii))

    mentions = materialize(_extract_mentions(pii_docs))
    term_spans = _find_terms_to_redact(texts, pii_docs, mentions, policy)
    spans = (
        derive(mentions, replacement="concat('[', upper(kind), ']')")
        .drop("entity")
        .unionByName(term_spans)
    )
    clean_docs = texts.where(f"NOT {has_pii}").selectExpr(
        "doc_id", f"CAST(array() AS {SPANS_TYPE})", "text"
    )
    return _replace_spans(pii_docs, spans).union(clean_docs)


def _all_matches(pattern: str) -> str:
    return f"regexp_extract_all(text, {literal(pattern)}, 0)"


def _locate_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return one row per regex match with its ``kind``, matched text (``found``), ``start`` and ``end``.

    Spark does not expose match offsets, so they are computed as running sums of the match and gap lengths.
    """
    match_arrays = ", ".join(
        f"""zip_with(split(text, {literal(pattern)}), {_all_matches(pattern)},
            (gap, found) -> struct({literal(kind)} AS kind, length(gap) AS gap, found AS found))"""
        for kind, pattern in patterns.items()
    )
    exploded = texts.selectExpr(
        "doc_id", f"posexplode(concat({match_arrays})) AS (number, piece)"
    )
    matched = exploded.select("doc_id", "number", "piece.*").where("found IS NOT NULL")
    with_end = derive(
        matched,
        end="int(sum(gap + length(found)) OVER (PARTITION BY doc_id, kind ORDER BY number))",
    )
    return with_end.selectExpr(
        "doc_id", "kind", "found", "end - length(found) AS start", "end"
    )


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    candidates = _locate_matches(
        pii_docs, {kind: rule.pattern for kind, rule in PII_RECOGNIZERS.items()}
    )
    cases = [
        f"WHEN {literal(kind)} THEN IF({rule.is_valid}, {rule.entity}, NULL)"
        for kind, rule in PII_RECOGNIZERS.items()
    ]
    with_entity = derive(
        candidates,
        entity=evaluate_once(f"concat(kind, ':', CASE kind {' '.join(cases)} END)"),
    )
    return with_entity.where("entity IS NOT NULL").drop("found")


def _find_terms_to_redact(
    texts: DataFrame, pii_docs: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the spans of terms that reach the disclosure threshold."""
    corpus_size = double(texts.count())
    pmi_threshold = (
        f"{double(policy.threshold)} * ln({corpus_size} / entity_docs) - 1E-9D"
    )

    def discloses_entity(joint_count: str) -> str:
        pmi = f"ln({corpus_size} / entity_docs * ({joint_count} / term_docs))"
        return f"{joint_count} >= {policy.min_documents} AND {pmi} >= {pmi_threshold}"

    doc_entities = _entity_postings(
        mentions,
        f"entity_docs >= {policy.min_documents} AND entity_docs < {corpus_size}",
    )
    postings = materialize(
        _term_postings(pii_docs.join(doc_entities, "doc_id", "left_semi"))
    )
    term_stats = postings.join(
        _document_frequencies(
            texts, postings.select("term").distinct(), policy.stem_chars
        ),
        "term",
    )
    pairs = materialize(
        term_stats.join(doc_entities, "doc_id").where(
            discloses_entity("least(entity_docs, term_docs)")
        )
    )
    disclosing_pairs = with_group_first(pairs, ["entity", "term"], "doc_id").where(
        discloses_entity("group_size")
    )

    stem_is_safe = f"length(term) > {policy.stem_chars} AND ln({corpus_size} / stem_docs) < {pmi_threshold}"
    redactions = materialize(
        aggregate(
            disclosing_pairs, ["doc_id", "term"], generalise=f"bool_and({stem_is_safe})"
        )
    )
    terms = _terms_outside_mentions(
        pii_docs.join(redactions, "doc_id", "left_semi"), mentions
    )
    return terms.join(redactions, ["doc_id", "term"]).selectExpr(
        "doc_id",
        "IF(generalise, 'generalised', 'removed') AS kind",
        "start",
        "end",
        f"IF(generalise, concat(left(term, {policy.stem_chars}), '*'), '[REMOVED]') AS replacement",
    )


def _terms_outside_mentions(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each lowercased ``term`` not fully contained in a mention, with its ``start`` and ``end``."""
    terms = _locate_matches(texts, {"term": TERM_PATTERN}).selectExpr(
        "doc_id", "lower(found) AS term", "start", "end"
    )
    spans = terms.unionByName(
        mentions.selectExpr("doc_id", "string(NULL) AS term", "start", "end")
    )
    max_mention_end = (
        "max(IF(term IS NULL, end, 0)) OVER (PARTITION BY doc_id ORDER BY start)"
    )
    return (
        derive(spans, covered=max_mention_end)
        .where("term IS NOT NULL AND end > covered")
        .drop("covered")
    )


def _entity_postings(mentions: DataFrame, condition: str) -> DataFrame:
    """Return ``(entity, doc_id)`` postings whose document frequency, ``entity_docs``, satisfies ``condition``.

    Entities with identical document sets score the same against every term, so only one representative is
    kept. A duplicated list of addresses then costs no more than a single address.
    """
    postings = materialize(mentions.select("entity", "doc_id").distinct())
    digests = {
        "hash": "bit_xor(xxhash64(doc_id))",
        "check": "bit_xor(xxhash64(1, doc_id))",
    }
    entities = aggregate(postings, ["entity"], entity_docs="count(*)", **digests).where(
        condition
    )
    representatives = aggregate(
        entities, ["entity_docs", *digests], entity="min(entity)"
    )
    return materialize(
        postings.join(materialize(representatives.drop(*digests)), "entity")
    )


def _term_postings(texts: DataFrame) -> DataFrame:
    """Return a ``(doc_id, term)`` row for each distinct lowercased term in each document."""
    distinct_terms = f"array_distinct(transform({_all_matches(TERM_PATTERN)}, found -> lower(found)))"
    return texts.selectExpr("doc_id", f"explode({distinct_terms}) AS term")


def _document_frequencies(
    texts: DataFrame, terms: DataFrame, stem_chars: int
) -> DataFrame:
    """Return the corpus document frequency of each term in ``terms``, and a lower bound on that of its stem."""
    counts = materialize(
        aggregate(_term_postings(texts), ["term"], term_docs="count(*)")
    )
    counts = derive(counts, stem=f"left(term, {stem_chars})")
    stems = materialize(aggregate(counts, ["stem"], stem_docs="max(term_docs)"))
    return materialize(counts.join(terms, "term").join(stems, "stem").drop("stem"))


def _replace_spans(pii_docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Collect and replace each document's spans. A span contained in an earlier one adds no replacement."""
    preceding = f"OVER (PARTITION BY doc_id ORDER BY {_SPAN_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered_spans = derive(
        spans,
        place=f"count(*) {preceding}",
        covered=f"coalesce(max(end) {preceding}, 0)",
    )
    edit = "struct(place, covered, struct(kind, start, end, replacement) AS span)"
    edits = aggregate(
        numbered_spans,
        ["doc_id"],
        edits=f"sort_array(collect_list({edit}))",
        last_end="max(end)",
    )

    def slice_text(start: str, stop: str) -> str:
        # Indexing a character array is linear overall, whereas substring rescans from the start on every call.
        return f"array_join(transform({integers(start, stop)}, place -> characters[place]), '')"

    segment = f"concat({slice_text('e.covered', 'e.span.start')}, IF(e.span.end > e.covered, e.span.replacement, ''))"
    rewritten = f"concat(array_join(transform(edits, e -> {segment}), ''), substring(text, last_end + 1))"
    sanitised = let("characters", "split(left(text, last_end), '')", rewritten)
    return pii_docs.join(edits, "doc_id").selectExpr(
        "doc_id", "edits.span AS spans", f"{sanitised} AS sanitised"
    )
