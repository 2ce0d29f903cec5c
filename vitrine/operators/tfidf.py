"""TF-IDF on DataFrames of terms. Uses MLlib's formulas without requiring the vocabulary to fit in memory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    pmod,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from vitrine.operators.layout import prepare_lookup
from vitrine.workspace import materialize_with_metrics

HASH_BUCKETS = 262_144


class TfIdf(NamedTuple):
    """Fitted TF-IDF: ``weights`` per document and distinct token, and document ``frequencies`` for later scoring."""

    weights: DataFrame
    frequencies: DataFrame


def idf(num_documents: Column | int, document_frequency: Column) -> Column:
    """Compute the smoothed inverse document frequency, which is 0 for a token that appears in every document."""
    return log((lit(num_documents) + 1) / (document_frequency + 1))


def hash_bucket(token: Column, num_buckets: int = HASH_BUCKETS) -> Column:
    """Hash a token to its index in a fixed-size feature vector."""
    return pmod(xxhash64(token), lit(num_buckets)).cast("int")


def compute_term_frequencies(
    documents: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per document and distinct ``token``, with its count ``tf`` and a 0-based ``term_no``.

    Run-length encoding the sorted token array avoids a shuffle.
    """
    run_starts_sql = "filter(sequence(0, size(sorted) - 1), at -> NOT get(sorted, at) <=> get(sorted, at - 1))"
    return (
        documents.selectExpr(*id_columns, "sort_array(tokens) AS sorted")
        .selectExpr(*id_columns, "sorted", f"{run_starts_sql} AS starts")
        .selectExpr(
            *id_columns,
            """inline(transform(starts, (start, run) -> named_struct(
                'term_no', run,
                'token', sorted[start],
                'tf', coalesce(get(starts, run + 1), size(sorted)) - start)))""",
        )
    )


def compute_document_frequencies(documents: DataFrame) -> DataFrame:
    """Count the documents containing each token, returning ``token`` and ``df``."""
    tokens = documents.selectExpr("explode(array_distinct(tokens)) AS token")
    return tokens.groupBy("token").agg(count("*").alias("df"))


def compute_scoped_document_frequencies(
    documents: DataFrame, queries: DataFrame
) -> DataFrame:
    """Compute the document frequency ``df`` per ``scope`` and ``token``. Tokens found only in queries get 0."""
    document_tokens = documents.selectExpr(
        "scope", "explode(array_distinct(tokens)) AS token", "1 AS df"
    )
    query_tokens = queries.selectExpr(
        "scope", "explode(array_distinct(tokens)) AS token", "0 AS df"
    )
    return (
        document_tokens.union(query_tokens)
        .groupBy("scope", "token")
        .agg(F.sum("df").alias("df"))
    )


def count_documents(documents: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the documents for reuse and return them with their count."""
    materialized, metrics = materialize_with_metrics(documents, documents=count("*"))
    return materialized, metrics["documents"]


def fit_tfidf(documents: DataFrame, key: str) -> TfIdf:
    """Compute raw and L2-normalised TF-IDF weights for each document's ``tokens``. Zero vectors stay zero."""
    documents, num_documents = count_documents(documents.select(key, "tokens"))
    frequencies = prepare_lookup(
        compute_document_frequencies(documents).withColumn(
            "idf", idf(num_documents, col("df"))
        )
    )
    l2_norm = sqrt(F.sum(expr("weight * weight")).over(Window.partitionBy(key)))
    weights = (
        compute_term_frequencies(documents, [key])
        .join(frequencies, "token")
        .selectExpr(key, "token", "tf", "df", "tf * idf AS weight")
        .withColumn("unit_weight", coalesce(try_divide("weight", l2_norm), lit(0.0)))
    )
    return TfIdf(
        weights, frequencies.withColumn("documents", lit(num_documents).cast("long"))
    )


def fit_hashed_tfidf(
    documents: DataFrame, key: str, num_buckets: int = HASH_BUCKETS
) -> TfIdf:
    """Run :func:`fit_tfidf` with feature hashing, replacing each token with its ``bucket``."""
    hashed = documents.withColumn(
        "tokens", transform("tokens", lambda token: hash_bucket(token, num_buckets))
    )
    return TfIdf(
        *(
            table.withColumnRenamed("token", "bucket")
            for table in fit_tfidf(hashed, key)
        )
    )
