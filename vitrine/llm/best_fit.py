"""Pack documents into training sequences with bounded-space online best-fit, splitting only oversized documents.

Pieces are processed in shuffled order. Each is assigned to the open sequence with the tightest fit, or to a new one.
The number of open sequences is capped, and the fullest is closed when another is needed (Csirik and Johnson, 2001).
Pieces are partitioned into lanes with a fixed piece count, and each lane is packed independently within a task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from vitrine.llm.frames import (
    CHUNK_BYTES,
    arrow_udf_columns,
    map_batches,
    checkpoint,
    sanitize_text,
)
from vitrine.llm.packing import PackingResult
from vitrine.llm.tokenizing import TextEncoder, make_document_encoder
from vitrine.operators.layout import widen
from vitrine.operators.ranking import number_rows


class BestFitSettings(NamedTuple):
    """Sequence length and search limits for best-fit packing."""

    sequence_length: int = 2048
    open_sequences: int = 256
    lane_pieces: int = 8192
    """The number of pieces per lane, regardless of their length. Each lane ends with a few underfilled sequences."""
    seed: int = 0
    longest_first: bool = False
    """Sort each lane's pieces by descending length. This reduces padding when many sequences can stay open, but
    document length then determines which documents share a sequence."""


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """A pool of at most ``limit`` open bins. Bit ``f`` of the bitset is set when some bin has ``f`` units free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._by_free_space: defaultdict[int, list[int]] = defaultdict(list)
        self._bitset = self._open = self._started = 0

    def _take(self, free_space: int) -> int:
        bin_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bin_id

    def _keep(self, bin_id: int, free_space: int) -> None:
        if self._open == self._limit:
            self._take(_lowest_bit(self._bitset))
        self._by_free_space[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self._open += 1

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin ID and offset. Ties go to the most recently used bin."""
        if candidate_bits := self._bitset >> size:
            free_space = size + _lowest_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > size:
            self._keep(bin_id, free_space - size)
        return bin_id, self._capacity - free_space


def _assign_placements(pieces: DataFrame, settings: BestFitSettings) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``row`` and ``piece``, shuffling lengths but not token data."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Any]]:
        current_lane = bins = None
        for batch in batches:
            placements = []
            for lane, length in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist(), strict=True
            ):
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(settings.sequence_length, settings.open_sequences)
                bin_id, offset = bins.place(length)
                placements.append((lane << 32 | bin_id, offset))
            yield [batch["row"], batch["piece"], *zip(*placements, strict=True)]

    sort_keys = ["draw", "doc_id", "piece", "length", "row"]
    hashed = pieces.withColumn(
        "draw", xxhash64(lit(settings.seed), "digest", "piece")
    ).select(*sort_keys)
    lane = expr(f"position DIV {settings.lane_pieces}").alias("lane")
    lanes = number_rows(hashed, sort_keys).select(
        lane, "position", "row", "piece", "length"
    )
    packing_order = (
        ["lane", desc("length"), "position"] if settings.longest_first else ["position"]
    )
    sorted_pieces = widen(lanes, "lane").sortWithinPartitions(*packing_order)
    return map_batches(
        sorted_pieces,
        pack_partition,
        "row bigint, piece int, sequence_id bigint, offset bigint",
    )


def pack_best_fit(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    settings: BestFitSettings = BestFitSettings(),
) -> PackingResult:
    """Tokenize each ``text`` in full, append ``end_id``, and pack it as a single ``piece`` if it fits in a sequence.

    Longer texts of any size are split into full sequences plus a remainder. Null text is treated as empty and yields
    only the end token. All rows are packed, including duplicates and rows with a null ``doc_id``. The result is
    deterministic regardless of input order or partitioning. Sequence IDs are not contiguous. Empty input produces no
    pieces, and other columns are ignored.
    """
    if min(settings.sequence_length, settings.open_sequences, settings.lane_pieces) < 1:
        raise ValueError(
            "the sequence length and the numbers of sequences and pieces must be positive"
        )
    encoder = TextEncoder.from_file(tokenizer_file)
    encode = make_document_encoder(docs.sparkSession, encoder, end_id)
    token_columns = arrow_udf_columns(
        encode, [sanitize_text()], "doc_tokens bigint, ids binary", 2 * CHUNK_BYTES
    )
    tokenized = docs.select(col("doc_id").cast("bigint"), token_columns)
    seq_len = settings.sequence_length
    id_bytes = encoder.id_type.itemsize
    pieces = (
        checkpoint(
            tokenized.withColumns(
                {
                    "row": monotonically_increasing_id(),
                    "digest": xxhash64("doc_id", "ids"),
                }
            )
        )
        .selectExpr(
            "*",
            f"posexplode(sequence(0L, doc_tokens - 1, {seq_len}L)) AS (piece, start)",
        )
        .withColumn("length", expr(f"least(doc_tokens - start, {seq_len})"))
        .withColumn(
            "ids",
            expr(
                f"substring(ids, int({id_bytes} * start + 1), int({id_bytes} * length))"
            ),
        )
    )
    packed = pieces.join(
        _assign_placements(pieces, settings).hint("merge"), ["row", "piece"]
    )
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    return PackingResult(packed.select(*columns), encoder.id_type, seq_len)
