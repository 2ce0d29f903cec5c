"""Exact cosine search over descriptions of any length, using branch and bound on blocks of items.

Tokens are ordered from rare to common. If the first token that two vectors share is ``t``, their cosine similarity is
at most the product of their *suffix norms* (``reach``) at ``t``: the norm of the terms from ``t`` onward, relative to
the full norm. Items are sorted by their tokens and split into blocks, each storing its maximum suffix norm per token.

A query is first scored against one block containing its rarest token, which gives a lower bound (``floor``) on its k-th
score. Blocks in which no token can meet that threshold are pruned. Scoring a block is a matrix multiplication within a
task and yields at most k rows per query. Common tokens have small suffix norms, so they add no candidate blocks. If all
tokens are equally common, nothing can be pruned this way, and a long description scans every block in its scope.

Short descriptions do not depend on rare tokens. A large index stores them separately from long ones, and a short query
scans only those of their blocks that are on the *shortlist* of some subset of its tokens; see ``cosine_shortlists``.

Everything query-independent is precomputed at build time as *postings* from tokens to blocks. A search looks up only
the postings for its own tokens and the blocks it scans. In a self-join, each item is already weighted and located in
its initial block, so computing the thresholds needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from vitrine.operators.cosine_blocks import (
    SCORE_DECIMALS,
    Terms,
    capped_top_k_columns,
    cosine_similarities,
    levels,
)
from vitrine.operators.cosine_shortlists import (
    MAX_SHORT_TOKENS,
    Subsets,
    can_use_shortlists,
    build_shortlists,
)
from vitrine.operators.layout import (
    prepare_lookup,
    fingerprint,
    broadcast_if_small,
    get_shuffle_partitions,
    widen,
)
from vitrine.operators.ranking import diversified_top_k, top_per_group
from vitrine.operators.tfidf import compute_term_frequencies
from vitrine.sources.keyed_tables import KeyedTable
from vitrine.workspace import materialize_with_metrics

BLOCK_ITEMS = 1024
QUERIES_PER_BATCH = 512
# With about this many blocks or fewer, shortlists prune almost nothing.
_FEW_BLOCKS, _USUAL_ENTRY_BYTES = 16, 400
# Sentinel ``subset`` values covering all subsets that start with a token, for blocks without and with shortlists.
_UNLISTED, _LISTED = 0, 1
_BATCH_KEY = ("scope", "block", "party")
_BLOCK_BYTES = "200L * size(entries) + 48L * size(flatten(entries.terms)) + octet_length(string(entries.item))"

# Maps queries and items to a value in [0, 1) per pair. Among tied items, the lowest value ranks first.
TieBreak = Callable[[pa.StructArray, pa.StructArray], np.ndarray]


def quantized_score() -> Column:
    """Quantize ``score`` for comparison, rounding to an integer in units of ``10**-SCORE_DECIMALS``."""
    return expr(f"floor(score * {10**SCORE_DECIMALS} + 0.5D)")


def description_key() -> Column:
    """Return a fingerprint of ``scope`` and ``tokens`` that ignores token order."""
    return fingerprint("scope", sort_array("tokens"))


def weighted_vectors(
    documents: DataFrame, weights: DataFrame, home_postings: DataFrame | None = None
) -> DataFrame:
    """Replace ``tokens`` with TF-IDF weighted ``terms``. Rows must be distinct and have a ``scope`` and a ``key``.

    If ``home_postings`` is given, also add ``block``: the home block of the rarest token that has one.
    """
    group_cols = [name for name in documents.columns if name != "tokens"]
    term_sql = "struct(-idf AS commonness, xxhash64(token) AS token, tf * idf AS weight, tf * matched_idf AS matched)"
    terms = compute_term_frequencies(documents, group_cols).join(
        weights, ["scope", "token"]
    )
    aggregates = []
    if home_postings is not None:
        home_postings = home_postings.selectExpr("scope", "token AS hashed", "block")
        terms = terms.withColumn("hashed", xxhash64("token")).join(
            home_postings, ["scope", "hashed"], "left"
        )
        aggregates = [
            expr("max(struct(idf, block)) FILTER (WHERE block IS NOT NULL)")[
                "block"
            ].alias("block")
        ]
    return terms.groupBy(*group_cols).agg(
        expr(f"sort_array(collect_list({term_sql})) AS terms"), *aggregates
    )


def _split_into_blocks(entries: DataFrame, size: int) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scopes = batch["scope"].dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(
                (np.arange(len(scopes)) - np.searchsorted(scopes, scopes)) % size == 0
            )
            for start, end in pairwise([*starts, len(scopes)]):
                items = batch["entry"][start:end]
                terms = Terms.of(items)
                tokens, token_indices = np.unique(terms.tokens, return_inverse=True)
                max_suffix_norms = np.zeros(len(tokens))
                np.maximum.at(
                    max_suffix_norms, token_indices, terms.reach(terms.weights)
                )
                columns = [
                    batch["scope"][start : start + 1],
                    pa.ListArray.from_arrays([0, len(items)], items),
                ]
                yield pa.record_batch(
                    [*columns, pa.array([tokens]), pa.array([max_suffix_norms])],
                    names=schema.names,
                )

    schema = StructType([entries.schema["scope"]]).add(
        "entries", ArrayType(entries.schema["entry"].dataType)
    )
    schema = StructType(
        [
            *schema.toNullable(),
            *StructType.fromDDL("token array<bigint>, reach array<double>"),
        ]
    )
    return entries.mapInArrow(split_batches, schema).withColumn(
        "block", expr("array_min(entries.item.item_id)")
    )


def _build_postings(blocks: DataFrame, k: int, shortlisted: bool) -> DataFrame:
    """Build the inverted index: rows of ``scope``, ``token``, ``subset``, ``block``, ``reach`` and ``role``.

    Every block containing a token gets a ``holder`` posting, and the one with the largest suffix norm also gets a
    ``home`` posting. The null token represents a score of 0. Every block is a ``holder`` of it, and ``filler`` blocks
    contain the lowest ids in their scope. Shortlists are keyed by the rarest token in their subset.
    """
    has_shortlists = lit(shortlisted) & expr(
        f"forall(entries, entry -> size(entry.terms) <= {MAX_SHORT_TOKENS})"
    )
    subset = (
        when(has_shortlists, _LISTED).otherwise(_UNLISTED).cast("long").alias("subset")
    )
    postings = blocks.select("*", subset).selectExpr(
        "scope", "block", "subset", "inline(arrays_zip(token, reach))"
    )
    home_blocks = postings.groupBy("scope", "token").agg(
        expr("max(struct(round(reach, 6), block)).block AS block")
    )
    entries = blocks.selectExpr("scope", "block", "inline(entries)").withColumnRenamed(
        "kind", "category"
    )
    fallback_items = diversified_top_k(
        entries.drop("terms"), ["scope"], ["item.item_id"], k, col("cap")
    )
    default_exprs = [f"{_UNLISTED}L AS subset", "1D AS reach"]
    null_token_exprs = ["scope", "block", "bigint(NULL) AS token", *default_exprs]
    if shortlisted:
        postings = postings.unionByName(
            build_shortlists(blocks.filter(has_shortlists), k)
        )
    return (
        postings.unionByName(blocks.selectExpr(*null_token_exprs))
        .withColumn("role", lit("holder"))
        .unionByName(home_blocks.selectExpr("*", *default_exprs, "'home' AS role"))
        .unionByName(
            fallback_items.selectExpr(*null_token_exprs, "'filler' AS role").distinct()
        )
    )


def _build_lookup_keys(
    terms: Terms, thresholds: np.ndarray, short: np.ndarray
) -> pa.ListArray:
    """List each query's ``token`` and ``subset`` keys that can meet its threshold, with the ``reach`` ``needed``."""
    by_token = (terms.owners, terms.tokens, terms.reach(terms.matched))
    is_long_query = ~short[terms.owners]
    subsets = Subsets.of(terms, terms.matched, short)
    parts = [
        (*by_token, np.full(len(is_long_query), _UNLISTED)),
        (
            *(column[is_long_query] for column in by_token),
            np.full(is_long_query.sum(), _LISTED),
        ),
        (subsets.owners, subsets.rarest, subsets.shares, subsets.names),
    ]
    query_indices, tokens, norms, subset_ids = map(
        np.concatenate, zip(*parts, strict=True)
    )
    min_norms = (thresholds[query_indices] - 0.51) / 10**SCORE_DECIMALS / norms
    idx = np.flatnonzero(min_norms < 1.001)
    idx = idx[np.argsort(query_indices[idx], kind="stable")]
    lookups = pa.StructArray.from_arrays(
        [tokens[idx], subset_ids[idx], min_norms[idx]], ["token", "subset", "needed"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(query_indices[idx], np.arange(terms.count + 1)), lookups
    )


def _batch_by_partition(query_blocks: DataFrame) -> DataFrame:
    """Batch ``queries`` within each partition in one shuffle. Needs no count, but only suits a few blocks."""
    num_partitions = get_shuffle_partitions(query_blocks.sparkSession)
    with_partition_id = query_blocks.withColumn(
        "queue", expr(f"int(pmod(xxhash64(query.key), {num_partitions}))")
    )
    row_number_sql = (
        "row_number() OVER (PARTITION BY scope, block, queue ORDER BY query.key)"
    )
    return (
        with_partition_id.repartitionById(num_partitions, "queue")
        .withColumn("party", expr(f"{row_number_sql} DIV {QUERIES_PER_BATCH}"))
        .groupBy(*_BATCH_KEY, "queue")
        .agg(collect_list("query").alias("queries"))
    )


def _batch_by_count(pairs: DataFrame) -> DataFrame:
    """Materialize query-block pairs and add a batch id (``party``), salting each block by its query count."""
    pairs, metrics = materialize_with_metrics(
        pairs.withColumn("goal", xxhash64("scope", "block")), n=count("*")
    )
    if not (max_hot_blocks := metrics["n"] // (QUERIES_PER_BATCH + 1)):
        return pairs.withColumn("party", lit(0))
    batch_counts = pairs.groupBy("goal").agg(
        ceil(count("*") / QUERIES_PER_BATCH).alias("parties")
    )
    with_counts = pairs.join(
        broadcast_if_small(batch_counts.filter("parties > 1"), 32 * max_hot_blocks),
        "goal",
        "left",
    )
    return with_counts.withColumn(
        "party", expr("pmod(xxhash64(query.key), coalesce(parties, 1))")
    )


def _iter_query_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, pa.StructArray | None]]:
    for batch in batches:
        for queries, entries in zip(batch["queries"], batch["entries"], strict=True):
            yield queries.values, entries.values if entries.is_valid else None


def _best(items: pa.StructArray, costs: np.ndarray, k: int) -> np.ndarray:
    return capped_top_k_columns(
        costs, items.field("kind").to_numpy(), items.field("cap").to_numpy(), k
    )


def _break_ties_by_id(queries: pa.StructArray, items: pa.StructArray) -> np.ndarray:
    ranks = np.argsort(np.argsort(items.field("item").field("item_id").to_numpy()))
    return np.broadcast_to(ranks / len(items), (len(queries), len(items)))


@dataclass(frozen=True)
class CosineIndex:
    """A persistable index of item blocks and postings that returns up to ``k`` matches per query."""

    blocks: KeyedTable
    postings: KeyedTable
    k: int

    @classmethod
    def build(
        cls, items: DataFrame, weights: DataFrame, k: int, shortlisted: bool = True
    ) -> CosineIndex:
        """Index the ``k`` lowest ids per description and category. No other item can win a tie broken by id.

        Args:
            items: ``scope``, ``item_id``, ``tokens`` and any extra columns to pass through to the matches. With
                ``category`` and ``cap`` columns, a query gets at most ``cap`` items of that category. Only rows in the
                same ``scope`` are compared.
            weights: one row per ``scope`` and ``token``. An item's token is weighted by ``idf`` if the query lacks it,
                and by ``matched_idf``, which is at most ``idf``, if the query contains it.
            k: the number of matches per query.
            shortlisted: whether to build shortlists for a large index. Searches by ``min_score`` do not use them.
        """
        has_caps = "cap" in items.columns
        keyed_items = items.select(
            "scope",
            "tokens",
            description_key().alias("key"),
            xxhash64("category" if has_caps else lit(0)).alias("kind"),
            (col("cap") if has_caps else lit(k)).alias("cap"),
            struct(
                *(
                    name
                    for name in items.columns
                    if name not in ("scope", "tokens", "cap")
                )
            ).alias("item"),
        )
        vectors = weighted_vectors(
            top_per_group(keyed_items, ["key", "kind"], ["item.item_id"], k), weights
        )
        sort_keys = [
            "scope",
            F.size("entry.terms") > MAX_SHORT_TOKENS,
            "entry.terms.token",
            "entry.item.item_id",
        ]
        entries = vectors.select(
            "scope", struct("terms", "kind", "cap", "rank", "item").alias("entry")
        )
        sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks = KeyedTable.of(
            _split_into_blocks(sorted_entries, BLOCK_ITEMS),
            ["scope", "block"],
            _BLOCK_BYTES,
        )
        shortlisted = (
            shortlisted and blocks.size > _FEW_BLOCKS * BLOCK_ITEMS * _USUAL_ENTRY_BYTES
        )
        return cls(
            blocks,
            KeyedTable.of(
                _build_postings(blocks.rows, k, shortlisted), ["scope", "token"]
            ),
            k,
        )

    def plus(self, other: CosineIndex) -> CosineIndex:
        """Return the union of this index and a newly built index over disjoint scopes."""
        return CosineIndex(
            self.blocks.plus(other.blocks), self.postings.plus(other.postings), self.k
        )

    def _gathered(self, query_blocks: DataFrame) -> DataFrame:
        """Batch the ``query`` rows of each ``block`` according to their count, and join them to the block's entries."""

        def join_entries(batches: DataFrame, blocks: DataFrame) -> DataFrame:
            return batches.join(
                blocks.select("scope", "block", "entries"), ["scope", "block"], "left"
            )

        if self.blocks.is_broadcast_whole:
            return join_entries(
                _batch_by_partition(query_blocks), self.blocks.lookup()
            ).select("queries", "entries")
        query_blocks = _batch_by_count(query_blocks)
        batches = (
            widen(query_blocks, *_BATCH_KEY)
            .groupBy(*_BATCH_KEY)
            .agg(collect_list("query").alias("queries"))
        )
        # Spark skips this second shuffle if the blocks were broadcast.
        return widen(
            join_entries(batches, self.blocks.lookup(query_blocks)), *_BATCH_KEY
        ).select("queries", "entries")

    def _probes(self, initial_batches: DataFrame, min_level: int | None) -> DataFrame:
        """Compute each query's threshold (``floor``) and emit one row per key from :func:`_build_lookup_keys`.

        The threshold is ``min_level`` if given, otherwise the k-th quantized score in the query's initial block. An
        extra row with a null token carries the ``query`` and matches postings only if a score of 0 can qualify.
        """
        k = self.k

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for queries, items in _iter_query_batches(batches):
                terms = Terms.of(queries)
                thresholds = np.full(len(queries), min_level or 0)
                if min_level is None and items is not None:
                    quantized = levels(cosine_similarities(terms, Terms.of(items)))
                    top_scores = np.take_along_axis(
                        quantized, _best(items, -quantized, k), axis=1
                    )
                    thresholds = top_scores.min(axis=1) * (top_scores.shape[1] == k)
                lookups = _build_lookup_keys(
                    terms, thresholds, can_use_shortlists(terms) & (min_level is None)
                )
                yield pa.record_batch(
                    [queries, thresholds, lookups], names=schema.names
                )

        query_schema = initial_batches.selectExpr("queries[0] AS query").schema
        probe_ddl = "floor bigint, lookups array<struct<token bigint, subset bigint, needed double>>"
        schema = StructType([*query_schema, *StructType.fromDDL(probe_ddl)])
        # Salt ``subset`` on rows that must not match, so they do not skew the join.
        null_token_lookup = f"""struct(
            bigint(NULL) AS token,
            if(floor = 0, {_UNLISTED}L, xxhash64(query.key)) AS subset,
            if(floor = 0, 0D, 2D) AS needed)"""
        return (
            initial_batches.mapInArrow(build_probes, schema.toNullable())
            .selectExpr(
                "struct(query.*, floor) AS asker",
                f"inline(lookups || array({null_token_lookup}))",
            )
            .selectExpr(
                "asker.scope",
                "asker.key",
                "* EXCEPT (asker)",
                "if(token IS NULL, asker, NULL) AS query",
            )
        )

    def candidates(
        self,
        queries: DataFrame,
        weights: DataFrame,
        tie_break: TieBreak = _break_ties_by_id,
        min_score: float | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` items per candidate block, or all scoring at least ``min_score`` if given.

        ``queries`` must be distinct rows of ``scope``, ``tokens`` and a string ``key``, and ``weights`` must cover
        their tokens. The result has the query's ``key``, the index ``entry``, the ``score``, its quantized ``level``
        and the tie-break value ``tie``.
        """
        tokens_sql = "explode(array_append(transform(tokens, token -> xxhash64(token)), bigint(NULL))) AS token"
        postings = self.postings.lookup(queries.selectExpr("scope", tokens_sql))
        vectors = weighted_vectors(queries, weights, postings.filter("role = 'home'"))
        query_blocks = vectors.select(
            "scope", "block", struct("key", "scope", "block", "terms").alias("query")
        )
        return self._scored(
            self._gathered(query_blocks), postings, tie_break, min_score
        )

    def own_candidates(self, key: str, min_score: float | None = None) -> DataFrame:
        """Return :meth:`candidates` for every indexed description, including self-matches. Requires an uncapped index.

        ``key`` names a string column of the items. Each description is keyed by the value from its lowest-id item.
        """
        query_sql = f"named_struct('key', own.item.`{key}`, 'scope', scope, 'block', block, 'terms', own.terms)"
        initial_batches = self.blocks.rows.filter(
            "array_contains(entries.rank, 1)"
        ).selectExpr(
            f"transform(filter(entries, own -> own.rank = 1), own -> {query_sql}) AS queries",
            "entries",
        )
        return self._scored(
            initial_batches, self.postings.lookup(), _break_ties_by_id, min_score
        )

    def _scored(
        self,
        initial_batches: DataFrame,
        postings: DataFrame,
        tie_break: TieBreak,
        min_score: float | None,
    ) -> DataFrame:
        """Score each query against its initial block and every other block that can meet its threshold."""
        k = self.k

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for queries, items in _iter_query_batches(batches):
                scores = cosine_similarities(Terms.of(queries), Terms.of(items))
                tie_values = tie_break(queries, items)
                quantized = levels(scores)
                is_selected = np.full(quantized.shape, min_score is not None)
                if min_score is None:
                    np.put_along_axis(
                        is_selected,
                        _best(items, tie_values - quantized, k),
                        True,
                        axis=1,
                    )
                pairs = np.nonzero(
                    is_selected
                    & (quantized >= queries.field("floor").to_numpy()[:, None])
                )
                entries = (
                    pa.RecordBatch.from_struct_array(items)
                    .drop_columns(["terms"])
                    .take(pairs[1])
                )
                columns = [
                    queries.field("key").take(pairs[0]),
                    scores[pairs],
                    quantized[pairs],
                    tie_values[pairs],
                ]
                yield pa.record_batch(
                    [*columns, entries.to_struct_array()], names=schema.names
                )

        probes = self._probes(
            initial_batches,
            None if min_score is None else round(min_score * 10**SCORE_DECIMALS),
        )
        # With the default tie-break, the lowest ids rank first among zero scores, so only their blocks are needed.
        role = when(
            col("token").isNull() & (tie_break is _break_ties_by_id), "filler"
        ).otherwise("holder")
        column_renames = {"scope": "held_in", "token": "held", "subset": "held_with"}
        block_bounds = postings.filter(col("role") == role).withColumnsRenamed(
            column_renames
        )
        join_condition = expr(
            "scope = held_in AND token <=> held AND subset = held_with AND reach >= needed"
        )
        query_blocks = (
            probes.join(block_bounds, join_condition, "left")
            .groupBy("scope", "key")
            .agg(
                collect_set("block").alias("blocks"),
                any_value("query", True).alias("query"),
            )
            .selectExpr(
                "scope",
                "query",
                "explode(array_compact(array_union(blocks, array(query.block)))) AS block",
            )
        )
        entry_schema = self.blocks.rows.select(
            col("entries")[0].dropFields("terms").alias("entry")
        ).schema
        schema = StructType(
            [
                *StructType.fromDDL(
                    "key string, score double, level bigint, tie double"
                ),
                *entry_schema,
            ]
        )
        return self._gathered(query_blocks).mapInArrow(
            score_batches, schema.toNullable()
        )

    def winners(self, candidates: DataFrame, *tie_cols: str) -> DataFrame:
        """Return the top ``k`` candidates per query with their ``rank``, subject to per-category caps."""
        df = candidates.withColumn("category", col("entry.kind"))
        return diversified_top_k(
            df, ["key"], [desc("level"), *tie_cols], self.k, col("entry.cap")
        ).drop("category")

    def search(self, queries: DataFrame, weights: DataFrame) -> DataFrame:
        """Join each query to its matches, adding ``rank``, the items' pass-through columns and ``score``.

        Duplicate queries are evaluated once. Matches are ranked by rounded score, then by ``item_id``.
        """
        keyed_queries = queries.select(
            "scope",
            sort_array("tokens").alias("tokens"),
            description_key().alias("key"),
        )
        scored = self.candidates(keyed_queries.distinct(), weights)
        top_k = self.winners(widen(scored, "key"), "entry.item.item_id").select(
            "key", "rank", "entry.item.*", "score"
        )
        results = queries.withColumn("key", description_key()).join(
            prepare_lookup(top_k), "key"
        )
        return results.drop("key", "scope", "tokens")
