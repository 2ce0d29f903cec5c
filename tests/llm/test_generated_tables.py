"""Tests for the corpus jobs against reference implementations, using the smallest generated tables."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict
from importlib import resources

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support import assert_rows, collect_rows
from vitrine.llm import jobs
from vitrine.llm.stages import default_tokenizer
from vitrine.llm.tables import SCHEMAS


@pytest.fixture
def tables(data_sets):
    return data_sets("sf0.001")


@pytest.fixture
def docs(tables):
    return tables.stored("documents")


def test_quality_counts(spark, tables, docs):
    expected = [
        {"doc_id": doc["doc_id"], **brute_force.base_counts(doc["text"])}
        for doc in docs
    ]
    assert_rows(jobs.quality_verdicts(spark, tables.dir).select(*expected[0]), expected)


def test_repeated_passages(spark, tables, docs):
    expected = []
    for doc, spans in zip(
        docs, brute_force.repeated_spans([doc["text"] for doc in docs], 200)
    ):
        text = bytearray((doc["text"] or "").encode())
        row = {"doc_id": doc["doc_id"], "n_bytes": len(text), "n_spans": len(spans)}
        for span in reversed(spans):
            del text[span["start"] : span["end"]]
        expected.append(
            dict(
                row,
                n_removed=row["n_bytes"] - len(text),
                kept_sha256=hashlib.sha256(text).hexdigest(),
            )
        )
    assert_rows(jobs.repeated_passages(spark, tables.dir), expected)


def test_near_duplicate_classes(spark, tables, docs):
    ids = [doc["doc_id"] for doc in docs]
    shingle_sets = [brute_force.shingles(doc["text"]) for doc in docs]
    components = brute_force.components(
        ids, [(ids[a], ids[b]) for a, b in brute_force.links(shingle_sets)]
    )
    expected = [
        {"doc_id": i, "n_shingles": len(s), "component_id": components[i]}
        for i, s in zip(ids, shingle_sets)
    ]
    assert_rows(jobs.near_duplicate_classes(spark, tables.dir), expected)


def test_packed_pieces_cover_all_tokens_without_gaps(spark, tables, docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    token_ids = {
        doc["doc_id"]: [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for doc in docs
    }
    position = 0
    for piece in (
        jobs.packed_pieces(spark, tables.dir).orderBy("sequence_id", "offset").collect()
    ):
        assert (
            divmod(position, 2048) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= 2048
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        position += piece.length
    assert position == sum(len(token_ids[doc["doc_id"]]) for doc in docs)


def test_source_mix_meets_word_count_targets(spark, tables, docs):
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(brute_force.split_words(doc["text"]))
    sampled_sizes = dict(
        jobs.source_mix(spark, tables.dir).groupBy("source").sum("taken").collect()
    )
    # A corpus this small uses one-word blocks, and the schedule deviates from a target by at most a few blocks.
    assert sampled_sizes == pytest.approx(brute_force.mix_targets(source_sizes), abs=5)


def test_embedding_search_recall_is_at_least_90_percent(spark, tables):
    embeddings = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in tables.stored("embeddings")
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in embeddings.items()
        if np.isfinite(vector).all() and vector.any()
    }
    neighbours = defaultdict(set)
    for row in jobs.embedding_search(spark, tables.dir).collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
        neighbours[row.query_id].add(row.vec_id)

    def exact_top_k(query):
        return sorted(
            vectors.keys() - {query},
            key=lambda vec_id: (-vectors[query] @ vectors[vec_id], vec_id),
        )[:20]

    assert (
        np.mean(
            [
                i in neighbours[query]
                for query in vectors
                if query % 20 == 0
                for i in exact_top_k(query)
            ]
        )
        >= 0.9
    )


def article_text(page_html):
    """Extract the text of a page's article element. Only handles the simple markup of the generated pages."""
    article = re.search("<article>(.*)</article>", page_html or "", re.DOTALL)
    spaced_html = re.sub("</?(?:p|h1|br)>", " ", article[1] if article else "")
    return " ".join(
        brute_force.split_words(html.unescape(re.sub("<[^>]*>", "", spaced_html)))
    )


def test_text_extraction_generalizes_to_unlabelled_pages(spark, tables, tmp_path):
    pages = tables.stored("pages")
    labelled = [(page["html"], article_text(page["html"])) for page in pages[::3]]
    brute_force.create_df(spark, labelled, SCHEMAS["labelled_pages"]).write.parquet(
        f"{tmp_path}/labelled_pages.parquet"
    )
    (tmp_path / "pages.parquet").symlink_to(f"{tables.dir}/pages.parquet")
    actual = {
        row["page_id"]: row["text"]
        for row in collect_rows(jobs.page_texts(spark, str(tmp_path)))
    }
    assert actual == {page["page_id"]: article_text(page["html"]) for page in pages}


def test_benchmark_like_sample(spark, tables, docs):
    target_texts = [item["text"] for item in tables.stored("benchmark")]
    expected = brute_force.importance_sample(
        [(doc["doc_id"], doc["text"]) for doc in docs], target_texts
    )
    assert_rows(jobs.benchmark_like_sample(spark, tables.dir), expected)


def test_spelling_variants(spark, tables, docs):
    expected = brute_force.spelling_groups(
        word for doc in docs for word in brute_force.latin_words(doc["text"])
    )
    assert_rows(jobs.spelling_variants(spark, tables.dir), expected)


def test_spelling_variants_match_reference_sql_on_larger_table(spark, data_sets):
    data_dir = data_sets("sf0.01").dir
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        query = resources.read_text("vitrine.llm", "spelling_variants.sql")
        assert_rows(
            jobs.spelling_variants(spark, data_dir),
            connection.sql(query).to_arrow_table().to_pylist(),
        )
