"""Build hashed word shingle sets, and prefilter documents by their overlap with the rest of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from vitrine.llm.frames import (
    binary_array,
    arrow_udf_columns,
    list_array,
    lookup,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    checkpoint,
    text_chunks,
    utf8,
    rebatch_by_key,
)
from vitrine.llm.texts import flatten, repeat_indices, mix64, split_words
from vitrine.operators.layout import get_shuffle_partitions, widen

_TEXT_BYTES_PER_SHARD = 16 * 1024 * 1024
_POSTINGS_PER_FLUSH = 1 << 20
_SKETCH_SIZE = 4

# Placeholder for a token that is already known to be shared.
_SHARED_SENTINEL = np.uint64(0)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit tokens in one flat array, plus the count per text.

    ASCII letters are lowercased. A text with at least one but fewer than ``shingle_size`` words forms a single shingle.
    """
    words = split_words(texts, lower_ascii=True)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )[words.ids]
    # Zero-pad each text so that short texts still fill one shingle.
    offsets = sizes_to_offsets(words.counts + shingle_size)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = word_hashes
    tokens = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        tokens = mix64(tokens + padded[shift : shift + len(tokens)])
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    tokens = np.concatenate(
        [
            np.sort(tokens[offset : offset + count])
            for offset, count in zip(offsets, counts)
        ]
    )
    doc_indices = repeat_indices(counts)
    is_first = run_starts(tokens, doc_indices)
    return tokens[is_first], np.bincount(doc_indices[is_first], minlength=len(texts))


def _probe_limit(threshold: float) -> np.uint64:
    """Return the largest token to probe, covering about 1.5x the unshared fraction that a matching set can have."""
    return np.uint64(min(int(1.5 * (1 - threshold) * 2**64) + 2**59, 2**64 - 1))


def _partition_postings(
    tokens: np.ndarray, doc_ids: np.ndarray, n_shards: int
) -> list[Any]:
    """Pack postings into one row per shard. To avoid skew, at most two postings per token are sharded by token."""
    order = np.argsort(tokens)
    tokens[order[2:][tokens[order[2:]] == tokens[order[:-2]]]] = _SHARED_SENTINEL
    shard_ids = np.where(
        tokens == _SHARED_SENTINEL, mix64(doc_ids.view(np.uint64)), tokens
    ) % np.uint64(n_shards)
    shard_ids = shard_ids.astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    nonempty_shards, counts = np.unique(shard_ids, return_counts=True)
    return [
        nonempty_shards,
        binary_array(tokens[order], counts),
        binary_array(doc_ids[order], counts),
    ]


def _count_shared_probes(
    texts: DataFrame, shingle_size: int, probe_limit: np.uint64
) -> DataFrame:
    """Count the probed tokens of each ``doc_id`` that also occur in another row. IDs with none are omitted."""
    text_bytes = texts.agg(F.sum(octet_length("data"))).first()[0] or 0
    n_shards = max(
        4 * get_shuffle_partitions(texts.sparkSession),
        text_bytes // _TEXT_BYTES_PER_SHARD,
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Any]]:
        buffer: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for chunk in text_chunks(batch["data"]):
                tokens, sizes = shingle_sets(batch["data"][chunk], shingle_size)
                is_probed = tokens <= probe_limit
                buffer.append(
                    (
                        tokens[is_probed],
                        np.repeat(batch["doc_id"][chunk].to_numpy(), sizes)[is_probed],
                    )
                )
                if (
                    sum(len(chunk_tokens) for chunk_tokens, _ in buffer)
                    >= _POSTINGS_PER_FLUSH
                ):
                    yield _partition_postings(
                        *map(np.concatenate, zip(*buffer)), n_shards
                    )
                    buffer = []
        if buffer:
            yield _partition_postings(*map(np.concatenate, zip(*buffer)), n_shards)

    def count_shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Any]:
        for shard in rebatch_by_key(batches, "shard"):
            tokens = flatten(shard["tokens"])[0].view(np.uint64)
            doc_ids = flatten(shard["holders"])[0].view(np.int64)
            order = np.argsort(tokens)
            is_run_start = run_starts(tokens[order])
            is_shared = ~(is_run_start & np.append(is_run_start[1:], True)) | (
                tokens[order] == _SHARED_SENTINEL
            )
            yield np.unique(doc_ids[order[is_shared]], return_counts=True)

    postings = map_batches(
        texts.filter("doc_id IS NOT NULL"),
        emit_postings,
        "shard int, tokens binary, holders binary",
    )
    counts = map_batches(
        widen(postings, "shard").sortWithinPartitions("shard"),
        count_shared_tokens,
        "doc_id bigint, n bigint",
    )
    return lookup(counts.groupBy("doc_id").agg(F.sum("n").alias("shared")))


def _minhash_signatures(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a signature of independent MinHash values for each consecutive set. All sets must be non-empty."""
    permutations = (mix64(tokens + np.uint64(seed)) for seed in range(_SKETCH_SIZE))
    return np.column_stack(
        [
            np.minimum.reduceat(hashes, sizes_to_offsets(sizes)[:-1])
            for hashes in permutations
        ]
    )


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return each row's ``doc_id`` and shingle set ``size``, plus the set itself for near-duplicate candidates.

    To match another set, a set must share at least a ``threshold`` fraction of its tokens with it. Sets known to have
    too many unshared tokens are therefore pruned and get a null ``digest``. This eliminates most documents while
    shuffling only a fixed range of the token hashes. The remaining candidates have their ``tokens``, a ``digest`` of
    them, a MinHash ``sketch``, and ``oddness``: the fraction of their probed tokens that occur in no other row.
    """
    probe_limit = _probe_limit(threshold)

    def compute_set_columns(texts: pa.Array, n_shared: pa.Array) -> list[Any]:
        tokens, sizes = shingle_sets(texts, shingle_size)
        n_probed = np.bincount(
            repeat_indices(sizes)[tokens <= probe_limit], minlength=len(sizes)
        )
        n_unshared = n_probed - n_shared.fill_null(0).to_numpy()
        is_candidate = (sizes > 0) & (sizes - n_unshared >= threshold * sizes - 1e-6)
        tokens = tokens[np.repeat(is_candidate, sizes)]
        candidate_sizes = sizes * is_candidate
        packed_sets = binary_array(tokens, candidate_sizes).to_pylist()
        return [
            sizes,
            [
                xxhash.xxh3_128_digest(packed_set) if packed_set else None
                for packed_set in packed_sets
            ],
            list_array(tokens.view(np.int64), candidate_sizes),
            list_array(
                _minhash_signatures(tokens, sizes[is_candidate]).view(np.int64).ravel(),
                _SKETCH_SIZE * is_candidate,
            ),
            n_unshared / np.maximum(n_probed, 1),
        ]

    texts = docs.select(col("doc_id").cast("bigint"), utf8().alias("data"))
    output_schema = "size bigint, digest binary, tokens array<bigint>, sketch array<bigint>, oddness double"
    texts_with_counts = texts.join(
        _count_shared_probes(texts, shingle_size, probe_limit), "doc_id", "left"
    )
    return checkpoint(
        texts_with_counts.select(
            "doc_id",
            arrow_udf_columns(compute_set_columns, ["data", "shared"], output_schema),
        )
    )
