"""Tests for tokenization and sequence packing. All texts are synthetic."""

import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.brute_force import EDGE_CASE_TEXTS, documents, prose
from vitrine.llm import jobs, tokenizing
from vitrine.llm.packing import pack_documents
from vitrine.llm.stages import default_tokenizer
from vitrine.session import temporary_settings

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\v\f\x1c\x85\xa0\u1680\u2003\u3000\u0301.,'a1éÉß×Σİ—😀",
    "s",
    "ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 50)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokenizing.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = encoder.encode(pa.array(texts))
        assert (token_ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


def test_pieces_contain_each_token_once_and_fill_sequences(spark, tmp_path, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 40 * seed) for seed in range(30)),
        prose(0, 60_000),
    ]
    documents(spark, texts, 5).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = jobs.packed_pieces(spark, str(tmp_path)).collect()
    expected = [ids_of(text) for text in texts]
    position = 0
    packed_counts = [0] * len(texts)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(expected[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *token_ids)
        )
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == list(map(len, expected))


def test_packs_duplicate_and_null_id_rows(spark, ids_of):
    rows = [
        (7, "one two three"),
        (7, "one two three"),
        (None, prose(1, 20)),
        (None, None),
    ]
    docs_df = (
        spark.createDataFrame(rows, "doc_id bigint, text string")
        .coalesce(1)
        .withColumn("ids", lit(0))
    )
    packing = pack_documents(docs_df, default_tokenizer(), end_id=1, sequence_length=16)
    sequences = sorted(packing.sequences(pad_id=50256).collect())
    expected_ids = sum((ids_of(text) for _, text in rows), [])
    padded_ids = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), packing.id_type
    )
    assert padded_ids.tolist() == expected_ids + [50256] * (-len(expected_ids) % 16)
    assert [tuple(piece) for piece in sequences[0].boundaries] == [
        (0, 4, 7, 0),
        (4, 4, 7, 0),
        (8, 8, None, 0),
    ]


@pytest.mark.parametrize("split_bytes", ["3k", "128m"])
def test_preserves_storage_order_regardless_of_file_splits(
    spark, tmp_path, split_bytes
):
    (tmp_path / "documents.parquet").mkdir()
    for file_number, doc_ids in zip(
        [9, 10, 11, 12], np.split(np.arange(200), [5, 120, 130])
    ):
        table = pa.table(
            {
                "doc_id": doc_ids,
                "text": [prose(doc_id, 30) for doc_id in doc_ids.tolist()],
            }
        )
        pq.write_table(
            table,
            tmp_path / f"documents.parquet/part-{file_number}.parquet",
            row_group_size=10,
        )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.minPartitionNum": "1",
    }
    with temporary_settings(spark, split_conf):
        pieces = (
            jobs.packed_pieces(spark, str(tmp_path))
            .filter("start = 0")
            .orderBy("sequence_id", "offset")
            .collect()
        )
    assert [piece.doc_id for piece in pieces] == list(range(200))


def test_handles_empty_input(spark):
    assert (
        not pack_documents(documents(spark, []), default_tokenizer(), 1)
        .sequences()
        .collect()
    )
