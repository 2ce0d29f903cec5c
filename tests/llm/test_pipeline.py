"""End-to-end tests for the corpus pipeline. All texts are synthetic."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    create_df,
    mix_targets,
    prose,
    split_words,
)
from tests.support import written_rows
from vitrine.llm import stages
from vitrine.llm.tables import SCHEMAS

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, out, as_on_a_cluster
):
    clean = [prose(seed, 300) for seed in range(40)]
    passage = prose(100, 60)
    duplicates = [
        clean[0],
        clean[1] + " And more.",
        f"{prose(101, 200)}1{passage}",
        f"{passage}2{prose(102, 200)}",
    ]
    texts = [
        *clean,
        *duplicates,
        "$$$ ".join(prose(103, 200).split()),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (i, text, "en", ["a", "b", None][i % 3], len(text or ""))
        for i, text in enumerate(texts)
    ]
    create_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), out).collect()

    filtered, deduped, trimmed, mixed = (
        written_rows(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(table[0]) == COLUMNS for table in (filtered, deduped, trimmed, mixed)
    )
    assert sorted(row["doc_id"] for row in filtered) == list(range(44))
    assert sorted(row["doc_id"] for row in deduped) == [*range(40), 42, 43]
    expected_texts = dict(enumerate(clean)) | {
        doc_id: texts[doc_id].replace(passage, "") for doc_id in (42, 43)
    }
    assert {row["doc_id"]: row["text"] for row in trimmed} == expected_texts
    assert all(
        row["text"] == expected_texts[row["doc_id"]]
        and row["n_chars"] == len(row["text"])
        for row in mixed
    )
    sizes, sampled = (
        Counter(r["source"] for r in table for _ in split_words(r["text"]))
        for table in (trimmed, mixed)
    )
    # The tolerance is half a document plus the few one-word blocks by which the schedule may miss a target.
    assert all(
        abs(sampled[source] - target) <= 300 / 2 + 5
        for source, target in mix_targets(sizes).items()
    )

    ordered_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert len(list(Path(out, "source_mix").glob("part-*"))) > 3
    assert [piece.doc_id for piece in ordered_pieces if piece.start == 0] == [
        row["doc_id"] for row in mixed
    ]
    token_ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(stages.default_tokenizer())
    for piece in ordered_pieces:
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u2").tolist()
    doc_counts = Counter(row["doc_id"] for row in mixed)
    assert token_ids == {
        i: [*tokenizer.encode(expected_texts[i]).ids, 1] * count
        for i, count in doc_counts.items()
    }


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    first_text = prose(1, 80)
    second_text = prose(2, 80)
    rows = [(0, None), (1, ""), (2, first_text), (2, first_text), (None, second_text)]
    docs_df = create_df(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    docs_df = docs_df.withColumns(
        {
            name: lit("x")
            for name in ("kept", "component_id", "spans", "key", "row", "ids")
        }
    )
    results = [stage(spark, docs_df, "") for _, stage in corpus_pipeline.STAGES]
    assert all(result.columns == COLUMNS for result in results[:-1])
    assert [
        Counter(row.doc_id for row in result.collect())
        for result in (*results[:3], results[4])
    ] == [
        {2: 2, None: 1},
        {0: 1, 1: 1, 2: 1},
        {0: 1, 1: 1, None: 1},
        {0: 1, 1: 1, 2: 2, None: 1},
    ]
    assert len(mixed := results[3].collect()) == 5 and {row.text for row in mixed} == {
        first_text,
        second_text,
    }


def test_very_long_text_passes_all_stages_without_truncation(spark, out):
    text = prose(0, 300_000)
    df = create_df(spark, [(0, text, "en", "a", len(text))], SCHEMAS["documents"])
    pieces = (
        stages.run_stages(spark, corpus_pipeline.STAGES, df, "", out)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    token_ids = [*Tokenizer.from_file(stages.default_tokenizer()).encode(text).ids, 1]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u2").tolist()
        == 2 * token_ids
    )


def test_empty_corpus_produces_empty_output(spark, out):
    assert not stages.run_stages(
        spark,
        corpus_pipeline.STAGES,
        create_df(spark, [], SCHEMAS["documents"]),
        "",
        out,
    ).count()
