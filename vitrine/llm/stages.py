"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last returns exactly the columns of ``documents``. Empty input produces empty output, and texts of any length are
processed without truncation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when
from pyspark.sql.types import StructType

from vitrine.llm.frames import lookup
from vitrine.llm.jaccard_join import near_duplicate_components
from vitrine.llm.mixing import mix_sources, repeating_weights
from vitrine.llm.packing import pack_documents, file_order_key
from vitrine.llm.quality_rules import apply_quality_rules, fit_references
from vitrine.llm.repeated_spans import find_repeated_spans, with_kept_text
from vitrine.llm.tables import SCHEMAS
from vitrine.llm.tokenizing import tokenizer_path
from vitrine.sources.sinks import save_table
from vitrine.workspace import resolve_job_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SOURCE_WEIGHTS = repeating_weights(3, 1, 2)
END_OF_DOCUMENT = 1


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return tokenizer_path("byte_bpe_50k.json")


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*StructType.fromDDL(SCHEMAS["documents"]).names)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts are dropped; duplicates get the same result."""
    return _select_document_columns(
        apply_quality_rules(
            _select_document_columns(docs), fit_references(docs)
        ).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near duplicates.

    A text with no words forms its own cluster. Identical rows are deduplicated. Rows with a null ID belong to no
    cluster and are dropped.
    """
    canonical_ids = lookup(
        near_duplicate_components(docs)
        .filter("doc_id = component_id")
        .groupBy("doc_id")
        .count()
    )
    unique_docs = _select_document_columns(docs).join(
        canonical_ids.filter("count = 1"), "doc_id", "left_semi"
    )
    duplicate_ids = canonical_ids.filter("count > 1")
    return (
        unique_docs
        if duplicate_ids.isEmpty()
        else unique_docs.union(
            _select_document_columns(docs)
            .join(duplicate_ids, "doc_id", "left_semi")
            .distinct()
        )
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least 200 bytes, and drop documents left with no words as a result.

    Documents with no repeated passages pass through unchanged, even if their text is null or empty.
    """
    cleaned_docs = with_kept_text(find_repeated_spans(_select_document_columns(docs)))
    is_unchanged = size("spans") == 0
    column_updates = {
        "text": when(is_unchanged, col("text")).otherwise(col("kept_text")),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(length("kept_text")),
    }
    return _select_document_columns(
        cleaned_docs.filter(is_unchanged | col("kept_text").rlike(r"\S")).withColumns(
            column_updates
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return whole documents in mixture order. Upsampled documents repeat, and those with no words are excluded."""
    return mix_sources(docs, SOURCE_WEIGHTS).in_order(_select_document_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, and return each piece with its position and 16-bit token ``ids``.

    File names of a sorted table follow its sort order, so ordering by file preserves the mixture order.
    """
    return pack_documents(
        docs, default_tokenizer(), END_OF_DOCUMENT, order=file_order_key()
    ).pieces


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each stage's output to a Parquet table named after the stage, and pass that table to the next stage."""
    job_dir = resolve_job_folder(spark, "corpus", out_dir)
    for name, stage in stages:
        docs = save_table(stage(spark, docs, data_dir), f"{job_dir}/{name}")
    return docs
