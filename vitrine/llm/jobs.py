"""Jobs that run each operator over its full input table and return the results."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from vitrine.llm.best_fit import pack_best_fit
from vitrine.llm.chat_formatting import format_conversations
from vitrine.llm.frames import with_arrow_udf_columns
from vitrine.llm.html_extraction import extract_main_text, fit_content_model
from vitrine.llm.importance_resampling import fit_importance, resample, with_weights
from vitrine.llm.jaccard_join import near_duplicate_components
from vitrine.llm.mixing import mix_sources
from vitrine.llm.nearest_neighbours import build_index, search_index
from vitrine.llm.packing import PackingResult, pack_documents, file_order_key
from vitrine.llm.quality_classifier import fit_quality_model, score_quality
from vitrine.llm.quality_rules import apply_quality_rules, fit_references
from vitrine.llm.repeated_spans import find_repeated_spans, with_kept_bytes
from vitrine.llm.spelling_variants import group_variants, word_occurrences
from vitrine.llm.stages import END_OF_DOCUMENT, SOURCE_WEIGHTS, default_tokenizer
from vitrine.llm.tables import read_corpus_table
from vitrine.llm.tokenizing import tokenizer_path
from vitrine.llm.url_filter import UrlRule, fit_url_model, classify_urls
from vitrine.operators.layout import ensure_parallelism

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
QUALITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *columns
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word and repetition counts per document and apply quality rules using per-language references."""
    docs = _read_documents(spark, data_dir, "lang")
    return apply_quality_rules(docs, fit_references(docs)).drop("text", "lang")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation for training, with the span of each turn and the loss mask."""
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    ).rows()


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block page URLs by rule, falling back to a model fit on ``labelled`` (default: ``labelled_urls``)."""
    model = fit_url_model(
        read_corpus_table(spark, data_dir, "labelled_urls")
        if labelled is None
        else labelled
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, model, URL_RULES).drop("url")


def _with_checksums(packing: PackingResult) -> DataFrame:
    id_type = packing.id_type

    def compute_checksums(pieces: pa.Array) -> list[list[int]]:
        return [
            [
                zlib.crc32(np.frombuffer(ids, id_type).astype("<u4"))
                for ids in pieces.to_pylist()
            ]
        ]

    return with_arrow_udf_columns(
        packing.pieces, compute_checksums, ["ids"], "ids_crc32 bigint"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with a checksum of its 32-bit token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    packing = pack_documents(
        docs,
        tokenizer_file or default_tokenizer(),
        END_OF_DOCUMENT,
        order=file_order_key(),
    )
    pieces = _with_checksums(packing)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def best_fit_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Best-fit pack documents into 2,048-token sequences, splitting only longer ones. Return checksummed pieces."""
    packing = pack_best_fit(
        _read_documents(spark, data_dir),
        tokenizer_file or tokenizer_path("word_bpe_49k.json"),
        end_id,
    )
    return _with_checksums(packing).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def page_texts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Extract each page's main text using a content model fit on ``labelled`` (default: ``labelled_pages``)."""
    model = fit_content_model(
        read_corpus_table(spark, data_dir, "labelled_pages")
        if labelled is None
        else labelled
    )
    extracted = extract_main_text(
        ensure_parallelism(read_corpus_table(spark, data_dir, "pages")), model
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring repeated in the corpus and report removal statistics per document."""
    return with_kept_bytes(
        find_repeated_spans(_read_documents(spark, data_dir))
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linked by five-word shingle Jaccard similarity of at least 0.75."""
    return near_duplicate_components(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 80% of the labels and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for each id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a source mix 1.5 times the corpus size and report the number of words sampled from each document."""
    mix = mix_sources(_read_documents(spark, data_dir, "source"), SOURCE_WEIGHTS)
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to its much more frequent spelling and to the root of its variant group."""
    return group_variants(word_occurrences(_read_documents(spark, data_dir)))


def benchmark_like_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Compute each document's importance weight against the benchmark texts, then draw and rank a 5% sample."""
    docs = _read_documents(spark, data_dir)
    model = fit_importance(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return resample(with_weights(docs, model).drop("text"), seed=seed).drop("n_words")
