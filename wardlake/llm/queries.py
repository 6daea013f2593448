"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.sql import literal, literals
from wardlake.llm import (
    bpe,
    embedding_dedup,
    jaccard,
    language,
    line_dedup,
    mixing,
    neighbours,
    pii,
    warc,
)
from wardlake.sources.datasets import load_table
from wardlake.workspace import scratch_path

# Selects the 25% of documents held out from language model training so that its accuracy can be measured.
HELD_OUT_PREDICATE = "crc32(string(doc_id)) % 4 = 2"
# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
# Minimum occurrences for a line to count as boilerplate. A line too short to form a run may occur twice by chance.
BOILERPLATE_COPIES = 3

# DuckDB reference query for `archived_pages`, computed without writing an archive.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           IF(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

# Reference query for `deduplicated_lines` that compares lines directly, without hashing.
DEDUPLICATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INTEGER AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), triples AS (
    SELECT doc_id, number, list(trimmed) OVER ahead AS texts, list(number) OVER ahead AS numbers,
           count(*) OVER (PARTITION BY trimmed) AS copies
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM lines)
    WHERE trimmed <> ''
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), repeats AS (
    SELECT doc_id, numbers[1:size] AS numbers
    FROM (SELECT *, generate_subscripts(texts, 1) AS size FROM triples)
    WHERE size = 3 OR length(array_to_string(texts[1:size], '')) >= 200 OR (size = 1 AND copies >= 3)
    QUALIFY row_number() OVER (PARTITION BY texts[1:size] ORDER BY doc_id, number) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS is_removed FROM repeats
), edited AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') AS kept,
           list(number ORDER BY number) FILTER (is_removed) AS numbers
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, kept AS text, coalesce(len(numbers), 0) AS n_removed, coalesce(numbers, []) AS removed_lines
FROM documents LEFT JOIN edited USING (doc_id)
"""

# Reference query for `document_duplicates` that compares all pairs sharing a shingle, without pruning or hashing.
DOCUMENT_DUPLICATES_SQL = rf"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents
), words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place, len(found) AS word_count
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM lowered)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(word_count - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS reached, b.doc_id AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, partner FROM reachable JOIN links USING (reached)
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` as WARC files, read them back through the index, and return each page's record metadata."""
    root = scratch_path(spark, "archive")
    index = warc.write_warc(load_table(spark, data_dir, "pages"), root)
    pages = warc.read_pages(
        index,
        root,
        payload_bytes="bigint(length(payload))",
        payload_digest="sha2(payload, 256)",
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, redacted spans as ``kind:start:end``, and sanitised text."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return pii.sanitise(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = {literal(kind)}))) AS n_{kind}"
            for kind in pii.PII_RECOGNIZERS
        ),
        f"sha2({format_spans(f'filter(spans, s -> s.kind IN ({literals(pii.PII_RECOGNIZERS)}))')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "sanitised",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs and boilerplate, keeping first occurrences, and return the text and removed line numbers."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.remove_repeated_runs(
        docs, boilerplate_copies=BOILERPLATE_COPIES
    )
    return cleaned.selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed", "removed_lines"
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenised = bpe.encode_and_decode(
        load_table(spark, data_dir, "documents"), bpe.Vocabulary.load()
    )
    return tokenised.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and spans, using a model trained without the held-out split."""
    docs = load_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(f"NOT {HELD_OUT_PREDICATE}"))
    )
    return predictions.selectExpr(
        "doc_id",
        f"{HELD_OUT_PREDICATE} AS held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.spans",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of each one whose id is divisible by 20."""
    embeddings = load_table(spark, data_dir, "embeddings")
    top_neighbours = neighbours.find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20
    )
    return top_neighbours.orderBy("query_id", "rank")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label, at cosine similarity >= 0.98."""
    return embedding_dedup.group_similar_embeddings(
        load_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard.group_similar_documents(load_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    plan = mixing.plan_mix(load_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
