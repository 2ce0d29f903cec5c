"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenises each partition locally and counts its tokens. A prefix sum over those totals gives each
document's global offset, and the second pass splits it at sequence boundaries. No text or tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    lpad,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from vitrine.llm.frames import (
    CHUNK_BYTES,
    map_batches,
    sizes_to_offsets,
    checkpoint,
    text_chunks,
    sanitize_text,
)
from vitrine.llm.tokenizing import TextEncoder, make_document_encoder
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.ranking import running_total


class PackingResult(NamedTuple):
    """Tokenised documents, split into pieces and assigned to sequences."""

    pieces: DataFrame
    """One row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id``, ``offset`` within that sequence, and token ``ids``."""
    id_type: np.dtype
    """Storage dtype of ``ids``: little-endian uint16, or uint32 for a large vocabulary."""
    sequence_length: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with padded ``ids``, the unpadded ``tokens`` count and piece ``boundaries``."""
        piece = struct("offset", "length", "doc_id", "start", "ids")
        padding = lit(np.array([pad_id], self.id_type).tobytes())
        ids = expr("aggregate(pieces.ids, X'', (whole, part) -> concat(whole, part))")
        return (
            self.pieces.groupBy("sequence_id")
            .agg(
                sort_array(collect_list(piece)).alias("pieces"),
                F.sum("length").alias("tokens"),
            )
            .select(
                "sequence_id",
                rpad(ids, self.sequence_length * self.id_type.itemsize, padding).alias(
                    "ids"
                ),
                "tokens",
                transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                    "boundaries"
                ),
            )
        )


def file_order_key() -> Column:
    """Return a sort key for :func:`pack_documents` that orders a table by file name and block offset.

    The order is independent of how Spark splits or combines files. Shorter names sort first, because the part numbers
    in Spark's file names can exceed their zero-padded width.
    """
    file_name = input_file_name()
    return concat(
        lpad(length(file_name), 5, "0"),
        file_name,
        lpad(input_file_block_start(), 19, "0"),
    )


def _tokenize_documents(
    docs: DataFrame, encoder: TextEncoder, end_id: int, order: Column
) -> DataFrame:
    """Compute each document's token ids and offset within its partition, checkpointed so both stay stable."""
    encode = make_document_encoder(docs.sparkSession, encoder, end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Any]]:
        token_offset = 0
        for batch in batches:
            for rows in text_chunks(batch["text"], 2 * CHUNK_BYTES):
                counts, ids = encode(batch["text"][rows])
                offsets = token_offset + sizes_to_offsets(counts)
                yield [
                    batch["doc_id"][rows],
                    batch["stretch"][rows],
                    counts,
                    offsets[:-1],
                    ids,
                ]
                token_offset = offsets[-1]

    texts = docs.select(
        col("doc_id").cast("bigint"),
        order.alias("stretch"),
        sanitize_text().alias("text"),
    )
    schema = (
        "doc_id bigint, stretch string, doc_tokens bigint, preceding bigint, ids binary"
    )
    return checkpoint(
        map_batches(texts, tokenize, schema).withColumn(
            "partition", spark_partition_id()
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    order: Column | None = None,
) -> PackingResult:
    """Tokenise each full ``text``, append ``end_id``, and split the stream into sequences of ``sequence_length``.

    Documents are packed in partition order, or by :func:`file_order_key` if it is passed as ``order``. Only the last
    sequence can be short. Null text is treated as empty and yields only the end token, and long texts span multiple
    sequences. Every row is packed, including duplicates and rows with a null ``doc_id``. Empty input produces no
    pieces. Other columns are ignored. ``tokenizer_file`` is read once, on the driver.
    """
    encoder = TextEncoder.from_file(tokenizer_file)
    tokenized = _tokenize_documents(
        docs, encoder, end_id, lit("") if order is None else order
    )
    split_keys = ["stretch", "partition"]
    totals = tokenized.groupBy(*split_keys).agg(
        F.sum("doc_tokens").alias("tokens"), F.min("preceding").alias("opening")
    )
    offsets = prepare_lookup(
        running_total(totals, "tokens", split_keys).selectExpr(
            *split_keys, "before - opening AS shift"
        )
    )
    seq_len = sequence_length
    bytes_per_id = encoder.id_type.itemsize
    pieces = (
        tokenized.join(offsets, split_keys)
        .withColumn("first", expr("shift + preceding"))
        .withColumn(
            "sequence_id",
            expr(
                f"explode(sequence(first div {seq_len}, (first + doc_tokens - 1) div {seq_len}))"
            ),
        )
        .withColumn("start", expr(f"greatest(sequence_id * {seq_len} - first, 0)"))
        .withColumn(
            "length",
            expr(f"least((sequence_id + 1) * {seq_len} - first, doc_tokens) - start"),
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"(first + start) % {seq_len} AS offset",
            f"substring(ids, int({bytes_per_id} * start + 1), int({bytes_per_id} * length)) AS ids",
        )
    )
    return PackingResult(pieces, encoder.id_type, sequence_length)
