"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from math import log
from random import Random

from tests.llm.corpus import assert_no_python_udfs, collect_by_id, create_documents_df
from wardlake.llm import queries
from wardlake.llm.pii import sanitise
from wardlake.sources.datasets import load_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        luhn_checksum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def test_detected_identifiers_match_reference_regexes(spark):
    rng = Random(5)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "é",
        "\n",
        "1",
        "00",
        "256",
        "1.2.3.4",
        "x",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0000", "+30569309025904"]
    texts = [
        "a@b.c_d@e.f",
        None,
        "",
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    sanitised_df = sanitise(create_documents_df(spark, texts))
    assert_no_python_udfs(sanitised_df)
    actual = collect_by_id(sanitised_df)
    assert len(actual) == len(texts) and actual[1] == {
        "doc_id": 1,
        "spans": [],
        "sanitised": "",
    }
    for doc_id, text in enumerate(texts):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in actual[doc_id]["spans"]
        ]
        assert [span for span in spans if span[0] in PATTERNS] == reference_pii_spans(
            text
        )
        expected, offset = "", 0
        for span in actual[doc_id]["spans"]:
            expected += text[offset : span["start"]] + span["replacement"] * (
                span["end"] > offset
            )
            offset = max(offset, span["end"])
        assert actual[doc_id]["sanitised"] == expected + (text or "")[offset:]


def test_redacts_identifying_terms_and_scans_long_texts_without_truncation(spark):
    padding = " the" * 60
    texts = [
        f"Ask Zyxwin, the harpist: z@example.com{padding} Faraway Zyxwin",
        f"the Harpist zyxwin is Z@example.com{padding} faraway",
        "Quorble is the name at once@example.org",
        *["ask the name, it is hard at the end"] * 30,
        "a" * 200_000
        + " "
        + "1 " * 100_000
        + "x"
        + "; 10.0.0.1" * 5000
        + " b@c"
        + ".d" * 50_000,
    ]
    actual = {
        doc_id: row["sanitised"]
        for doc_id, row in collect_by_id(
            sanitise(create_documents_df(spark, texts))
        ).items()
    }
    assert actual[0] == f"Ask [REMOVED], the har*: [EMAIL]{padding} [REMOVED] [REMOVED]"
    assert actual[1] == f"the har* [REMOVED] is [EMAIL]{padding} [REMOVED]"
    assert actual[2] == "Quorble is the name at [EMAIL]" and actual[3] == texts[3]
    assert actual[33].endswith("1 1 x" + "; [IP]" * 5000 + " [EMAIL]")


def test_redacted_terms_match_document_level_cooccurrence_reference(spark):
    rng = Random(6)
    texts = []
    for _ in range(300):
        person_ids = rng.sample(range(60), rng.choice([0, 0, 1, 2]))
        names = [f"name{n}" for n in person_ids if rng.random() < 0.8] + [
            f"name{rng.randrange(400)}"
        ]
        addresses = [
            f"name{n}@example.com" if n % 3 else f"p{n}@example.com, 192.0.2.{n};"
            for n in person_ids
        ]
        texts.append(" ".join([*names, *["the"] * rng.choice([1, 100]), *addresses]))

    term_docs = defaultdict(set)
    entity_docs = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for term in re.findall(r"\w+", text):
            term_docs[term].add(doc_id)
        for _, start, end in reference_pii_spans(text):
            entity_docs[text[start:end]].add(doc_id)

    def identifies_entity(term: str, entity: str) -> bool:
        cooccurrences = len(term_docs[term] & entity_docs[entity])
        inverse_frequency = len(texts) / len(entity_docs[entity])
        return cooccurrences >= 2 and log(
            inverse_frequency * cooccurrences / len(term_docs[term])
        ) >= 0.8 * log(inverse_frequency)

    expected = set()
    for doc_id, text in enumerate(texts):
        spans = reference_pii_spans(text)
        for term in re.finditer(r"\w+", text):
            is_outside_pii = not any(
                start <= term.start() < end for _, start, end in spans
            )
            if is_outside_pii and any(
                identifies_entity(term[0], text[start:end]) for _, start, end in spans
            ):
                expected.add((doc_id, *term.span()))
    actual = collect_by_id(sanitise(create_documents_df(spark, texts)))
    redacted_spans = [
        (n, s["start"], s["end"])
        for n, row in actual.items()
        for s in row["spans"]
        if s["kind"] not in PATTERNS
    ]
    assert len(redacted_spans) == len(expected) > 0
    assert set(redacted_spans) == expected


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []


def test_pii_report_matches_reference_on_sample_documents(spark, small_dir):
    report = collect_by_id(queries.personal_data_report(spark, small_dir))
    docs = collect_by_id(load_table(spark, small_dir, "documents"))
    assert report.keys() == docs.keys()
    for doc_id, row in report.items():
        spans = reference_pii_spans(docs[doc_id]["text"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(span_strings).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert set(span_strings) <= set(row["spans"].split(",")) and bool(
            span_strings
        ) == bool(row["spans"])
