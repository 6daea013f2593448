"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve their input columns, including extra columns of any name. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.sql import identifier, aliased_columns
from wardlake.llm import bpe, jaccard, language, line_dedup, mixing
from wardlake.llm.queries import BOILERPLATE_COPIES, HELD_OUT_PREDICATE, SOURCE_WEIGHTS
from wardlake.sources.datasets import load_table
from wardlake.workspace import materialize

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to leave memory for Python workers after shuffles have filled the JVM heap.

    Stages are evaluated lazily, so the setting is not restored. An existing session value is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no clearly dominant language known to the model.

    Documents with a null ``lang`` are scored normally, but if no document is labeled, all are dropped.
    Duplicate rows are preserved.
    """
    _limit_arrow_batch_size(spark)
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs.where(f"NOT {HELD_OUT_PREDICATE}"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated line runs and boilerplate after their first occurrence, dropping documents this leaves blank.

    ``n_chars`` is recomputed for modified texts. Null and empty input texts are preserved. Rows with a
    null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    non_text_columns = ", ".join(
        identifier(name) for name in docs.columns if name != "text"
    )
    packed_df = docs.selectExpr("doc_id", "text", f"struct({non_text_columns}) AS doc")
    cleaned_df = line_dedup.remove_repeated_runs(
        packed_df, boilerplate_copies=BOILERPLATE_COPIES
    )
    filtered_df = cleaned_df.where(r"size(removed_lines) = 0 OR text RLIKE r'\S'")
    overrides = {
        "text": "text",
        "n_chars": "IF(size(removed_lines) = 0, doc.n_chars, length(text))",
    }
    return filtered_df.select(
        *aliased_columns(
            **{
                name: overrides.get(name, f"doc.{identifier(name)}")
                for name in docs.columns
            }
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates.

    Null and empty texts are preserved. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. Copies keep their ``doc_id``.

    A null source is treated as its own source, and null text counts as zero words. Rows with a null
    ``doc_id`` are dropped, and rows that share a ``doc_id`` are counted once.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether it round-trips. Null text yields no tokens."""
    _limit_arrow_batch_size(spark)
    return bpe.encode_and_decode(docs, bpe.Vocabulary.load()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
