"""Extract the main text of web pages with a conditional random field (CRF) over each page's element tree.

Each node is labelled boilerplate, content or mixed. Parent-child potentials propagate context, so a short paragraph
inside an article can be kept and a long comment inside a comment thread dropped. A text block is kept if its marginal
probability of being content exceeds a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vitrine.llm.frames import (
    arrow_udf_columns,
    sizes_to_offsets,
    sanitize_text,
    with_arrow_udf_columns,
)
from vitrine.llm.html_features import extract_page_features
from vitrine.llm.html_tree import Node, normalise_space, parse_page
from vitrine.llm.sampling import sample_by_hash
from vitrine.llm.tree_crf import Forest, TreeCrf, fit_tree_crf, sum_product

BOILERPLATE, MIXED, CONTENT = STATES = range(3)

_EXAMPLES_SCHEMA = (
    "parents array<int>, depths array<int>, features array<float>, labels array<int>"
)


def content_blocks(nodes: Sequence[Node], main_text: str) -> list[int] | None:
    """Return the indices of the fewest blocks that form ``main_text`` when joined by spaces.

    Ties prefer later blocks. Returns None if no sequence of blocks matches.
    """
    target = f"{text} " if (text := normalise_space(main_text)) else ""
    best_paths: dict[int, list[int]] = {0: []}
    for index, node in enumerate(nodes):
        for position in sorted(best_paths, reverse=True) if node.text else ():
            if target.startswith(f"{node.text} ", position):
                end = position + len(node.text) + 1
                path = [*best_paths[position], index]
                best_paths[end] = min(path, best_paths.get(end, path), key=len)
    return best_paths.get(len(target))


def _build_training_example(page: str, main_text: str) -> list[Any]:
    nodes = parse_page(page)
    content_indices = content_blocks(nodes, main_text)
    if content_indices is None:
        return [None] * 4
    forest, features = extract_page_features([nodes])
    block_counts = forest.subtree_sums(np.array([bool(node.text) for node in nodes]))
    content_counts = forest.subtree_sums(
        np.isin(np.arange(len(nodes)), content_indices)
    )
    labels = np.select(
        [content_counts == 0, content_counts == block_counts],
        [BOILERPLATE, CONTENT],
        MIXED,
    )
    return [
        forest.parents.tolist(),
        forest.depths.tolist(),
        features.astype(np.float32).ravel(),
        labels.tolist(),
    ]


def fit_content_model(labelled_df: DataFrame, sample_size: int = 1000) -> TreeCrf:
    """Fit the model on at most ``sample_size`` rows of ``html`` and its main ``text``, sampled by page hash.

    Rows with a null in either column are ignored, as are pages whose text does not align with whole blocks. Raises
    ``ValueError`` if no usable page remains.
    """

    def build_examples(pages: pa.Array, texts: pa.Array) -> list[Any]:
        return list(
            zip(
                *map(_build_training_example, pages.to_pylist(), texts.to_pylist()),
                strict=True,
            )
        )

    valid_df = labelled_df.select("html", "text").dropna()
    sample_df = sample_by_hash(valid_df, "html", sample_size, valid_df.count())
    examples_df = sample_df.select(
        arrow_udf_columns(
            build_examples, [sanitize_text("html"), sanitize_text()], _EXAMPLES_SCHEMA
        )
    )
    table = examples_df.filter(col("labels").isNotNull()).toArrow()
    if not len(table):
        raise ValueError("no labelled page has a text that consists of its blocks")
    parents, depths, features, labels = (
        column.combine_chunks().flatten().to_numpy() for column in table.columns
    )
    page_starts = np.maximum.accumulate(
        np.where(parents < 0, np.arange(len(parents)), 0)
    )
    forest = Forest(np.where(parents < 0, -1, page_starts + parents), depths)
    return fit_tree_crf(
        forest, features.astype(float).reshape(len(labels), -1), labels, len(STATES)
    )


def predict_main_texts(
    pages: Sequence[str], model: TreeCrf, threshold: float = 0.5
) -> list[str]:
    """Return each page's blocks whose marginal content probability exceeds ``threshold``, joined by spaces."""
    parsed = [parse_page(page) for page in pages]
    forest, features = extract_page_features(parsed)
    marginals = sum_product(
        forest, features @ model.weights, model.transitions
    ).marginals
    masks = np.split(
        marginals[:, CONTENT] > threshold,
        sizes_to_offsets([len(nodes) for nodes in parsed])[1:-1],
    )
    return [
        " ".join(
            node.text
            for node, is_content in zip(nodes, mask.tolist(), strict=True)
            if is_content and node.text
        )
        for nodes, mask in zip(parsed, masks, strict=True)
    ]


def extract_main_text(
    pages: DataFrame, model: TreeCrf, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the main text of each row's full ``html``, in one pass without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed and joined by a
    space in document order. Null or empty pages, and pages without main text, produce an empty string. Each input row
    produces one output row regardless of page length, and empty input produces no rows. An existing ``text`` column is
    replaced; all other columns are preserved.
    """
    return with_arrow_udf_columns(
        pages,
        lambda html: [predict_main_texts(html.to_pylist(), model, threshold)],
        [sanitize_text("html")],
        "text string",
    )
