"""Tests for best-fit packing against a list-based reference implementation. All texts are synthetic."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64
from tokenizers import Tokenizer

from tests.llm.brute_force import EDGE_CASE_TEXTS, documents, create_df, prose
from vitrine.llm import jobs
from vitrine.llm.best_fit import BestFitSettings, OpenBins, pack_best_fit
from vitrine.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path("word_bpe_49k.json")


def best_fit(sizes, capacity, max_open_bins):
    """Yield the bin ID and offset of each item. Open bins are kept in a list, most recently used first."""
    bin_sizes, open_bins = [], []
    for size in sizes:
        candidates = [
            bin_id for bin_id in open_bins if bin_sizes[bin_id] + size <= capacity
        ]
        best_bin = max(candidates, key=bin_sizes.__getitem__, default=len(bin_sizes))
        if candidates:
            open_bins.remove(best_bin)
        else:
            bin_sizes.append(0)
        yield best_bin, bin_sizes[best_bin]
        bin_sizes[best_bin] += size
        if bin_sizes[best_bin] < capacity:
            if len(open_bins) == max_open_bins:
                open_bins.remove(max(open_bins, key=bin_sizes.__getitem__))
            open_bins.insert(0, best_bin)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_placement_matches_linear_scan(sizes, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    assert [bins.place(size) for size in sizes] == list(
        best_fit(sizes, 20, max_open_bins)
    )


def test_fullest_bin_is_closed_first():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(size) for size in (6, 8, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]


def test_preserves_all_tokens_and_splits_only_long_texts(spark, tmp_path, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 7 * seed) for seed in range(90)),
        prose(0, 60_000),
        "a " * 2047,
        "a " * 2048,
    ]
    documents(spark, texts, 5).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = jobs.best_fit_pieces(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, i, 2048 * i, len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert sorted(piece[:5] for piece in pieces) == expected
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.9 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("longest_first", [False, True])
def test_each_lane_is_packed_in_arrival_order(
    spark, as_on_a_cluster, vocabulary, longest_first
):
    texts = ["a " * (i % 14) for i in range(600)]
    settings = BestFitSettings(16, 3, 40, longest_first=longest_first)
    pieces_df = pack_best_fit(documents(spark, texts), vocabulary, 0, settings).pieces
    ordered_pieces = pieces_df.orderBy(
        xxhash64(lit(0), xxhash64("doc_id", "ids"), "piece")
    ).collect()
    pieces_by_lane = defaultdict(list)
    for position, piece in enumerate(ordered_pieces):
        pieces_by_lane[position // settings.lane_pieces].append(piece)
    assert len(pieces_by_lane) > 10
    for lane, pieces in pieces_by_lane.items():
        if longest_first:
            pieces.sort(key=lambda piece: -piece.length)
        expected = [
            (lane << 32 | bin_id, offset)
            for bin_id, offset in best_fit([p.length for p in pieces], 16, 3)
        ]
        assert [(piece.sequence_id, piece.offset) for piece in pieces] == expected


def test_packing_duplicate_and_null_id_rows_is_independent_of_partitioning(
    spark, vocabulary
):
    rows = (
        [(7, "one two three")] * 200
        + [(None, None)]
        + [(None, prose(seed, seed)) for seed in range(20)]
    )

    def pack_sequences(num_partitions):
        docs_df = create_df(spark, rows, "doc_id bigint, text string", num_partitions)
        name_collision_df = docs_df.withColumns(
            {name: lit("x") for name in ("row", "ids", "piece")}
        )
        return sorted(
            pack_best_fit(name_collision_df, vocabulary, 0, BestFitSettings(16, 4, 10))
            .sequences()
            .collect()
        )

    sequences = pack_sequences(5)
    assert sequences == pack_sequences(1)
    assert (
        sum(
            piece.doc_id == 7 for sequence in sequences for piece in sequence.boundaries
        )
        == 200
    )
    assert (
        max(Counter(sequence.sequence_id >> 32 for sequence in sequences).values())
        <= 10
    )


def test_handles_empty_input_and_rejects_invalid_settings(
    spark, vocabulary, monkeypatch
):
    assert not pack_best_fit(documents(spark, []), vocabulary, 0).pieces.collect()
    with pytest.raises(ValueError, match="must be positive"):
        pack_best_fit(
            documents(spark, []), vocabulary, 0, BestFitSettings(open_sequences=0)
        )
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        tokenizer_path("word_bpe_49k.json")
