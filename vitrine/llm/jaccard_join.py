"""An exact Jaccard self-join of word shingles, by a token-group matrix.

1. Documents that cannot link to any other are set aside, and equal sets are merged into one (``shingles``).
2. Similar sets are partitioned into groups of bounded size, around a leader with which they share a MinHash value.
3. Each group stores the union of its tokens. The matrix has an entry for every token of every union.
4. A set's overlap with any member of a group is at most its overlap with the union. The matrix names the groups that
   hold one of the set's rarest tokens, which are the only ones for which that bound can suffice.
5. Only the groups whose bound does suffice are opened, and their members compared with the set.

Texts from one template defeat that bound: all their unions are alike. Where only classes are wanted, each group of such
a crowd is therefore first compared with two others, and the sets that this connects are not compared any further.

The partition decides only how much work there is. No link depends on it. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from vitrine.llm.components import connected_components
from vitrine.llm.frames import lookup, map_batches, checkpoint
from vitrine.llm.shingles import build_shingle_sets
from vitrine.operators.layout import once, salted_join, widen
from vitrine.operators.ranking import number_rows

_TOKENS_PER_MATMUL = 4096


class JoinSettings(NamedTuple):
    """What counts as a link, and how large groups are on average at most. Sizes change no result."""

    shingle_words: int = 5
    threshold: float = 0.75
    group_sets: int = 256
    group_tokens: int = 250_000
    crowd_groups: int = 8
    """Groups form a crowd if more than so many, of several families, would be paired by one token."""

    @property
    def fraction(self) -> tuple[int, int]:
        """The threshold as two integers, so that a similarity which equals it is never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


class SimilarityJoin(NamedTuple):
    """All links of a corpus, without the pairs that copies would multiply them into."""

    membership: DataFrame
    """Each ``doc_id`` with its ``n_shingles`` and its ``representative``, the smallest id with the same set."""
    links: DataFrame
    """The linked representatives ``a < b`` with their ``similarity``."""


def _distinct_sets(sets: DataFrame) -> DataFrame:
    alike = [F.first(name).alias(name) for name in ("size", "tokens", "sketch")]
    return checkpoint(
        sets.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            count("*").alias("copies"),
            F.min("oddness").alias("oddness"),
            *alike,
        )
    )


def _assign_leaders(distinct: DataFrame) -> DataFrame:
    """Each set's ``leader``: of the sets that share a MinHash value with it, the one most like an original."""
    rank = struct("oddness", (-col("copies")).alias("rarity"), "id", "digest")
    keyed = distinct.select(
        "digest", "size", rank.alias("rank"), explode("sketch").alias("key")
    )
    best = lookup(keyed.groupBy("key").agg(F.min("rank").alias("best")))
    return lookup(
        keyed.join(best, "key")
        .groupBy("digest", "size")
        .agg(F.min("best")["digest"].alias("leader"))
    )


def _partition_into_groups(
    distinct: DataFrame, settings: JoinSettings, every_link: bool
) -> DataFrame:
    """One row per ``group`` with its ``members`` and their ``union``.

    Unless ``every_link`` is wanted, the sets that link to their leader are ``joined``: they form one ``family``,
    however many groups they fill, and need never be compared with each other. Any other group is a family of its own.
    """
    least, whole = settings.fraction
    leaders = _assign_leaders(distinct)
    load = greatest(
        count("*") / settings.group_sets, F.sum("size") / settings.group_tokens
    )
    blocks = lookup(leaders.groupBy("leader").agg(ceil(load).alias("blocks")))
    hubs = distinct.selectExpr(
        "digest AS leader", "id AS hub", "tokens AS hub_tokens"
    ).join(blocks, "leader")
    overlap = size(array_intersect("tokens", "hub_tokens")).cast("bigint")
    joined = lit(not every_link) & (
        (least + whole) * overlap >= least * (col("size") + size("hub_tokens"))
    )
    placed = (
        checkpoint(distinct.select("digest", "id", "tokens").join(leaders, "digest"))
        .join(checkpoint(hubs), "leader")
        .withColumns(
            {"joined": joined, "block": pmod(xxhash64("digest"), col("blocks"))}
        )
        .withColumn("group", expr("concat(leader, binary(concat(joined, block)))"))
        .withColumn(
            "family", expr("concat(leader, binary(if(joined, '', string(block))))")
        )
    )
    # With the leader among its keys, this aggregation would reuse the join's shuffle and keep a family in one task.
    members = collect_list(struct("id", "tokens")).alias("members")
    return _with_unions(placed.groupBy("group", "family", "hub", "joined").agg(members))


def _with_unions(groups: DataFrame) -> DataFrame:
    smallest = (
        "array_min(transform(members, member -> size(member.tokens))) AS smallest"
    )
    return checkpoint(
        groups.selectExpr(
            "*", "array_distinct(flatten(members.tokens)) AS union", smallest
        )
    )


def _prefixes(groups: DataFrame, settings: JoinSettings) -> DataFrame:
    """The entries of the token-group matrix by which a ``group`` can be linked to another ``family``.

    Tokens that stay within one family come first, and the others in order of the number of groups that hold them. The
    first token that two linked sets share must leave enough of each set behind it, which rules out a set's commonest
    tokens and limits the ``partner_size`` for the others. Boilerplate therefore pairs only sets that consist of little
    else.
    """
    least, whole = settings.fraction
    matrix = groups.select("group", "family", explode("union").alias("token"))
    outward = expr("min(xxhash64(family)) < max(xxhash64(family)) AS outward")
    spread = checkpoint(
        matrix.groupBy("token")
        .agg(count("*").alias("groups"), outward)
        .filter("outward")
        .drop("outward")
    )
    by_rarity = (
        matrix.join(spread, "token")
        .groupBy("group")
        .agg(
            sort_array(collect_list(struct("groups", "token")))["token"].alias(
                "by_rarity"
            )
        )
    )
    return checkpoint(
        groups.join(by_rarity, "group")
        .selectExpr("group", "family", "by_rarity", "inline(members)")
        .selectExpr(
            "group",
            "family",
            "bigint(size(tokens)) AS size",
            "array_intersect(by_rarity, tokens) AS outward",
        )
        .withColumn("reach", size("outward").cast("bigint"))
        .selectExpr(
            "group",
            "family",
            "size",
            "reach",
            "posexplode_outer(outward) AS (i, token)",
        )
        .filter(f"{whole} * (reach - i) >= {least} * size")
        .withColumn(
            "partner_size", expr(f"(reach - i) * {least + whole} div {least} - size")
        )
        .groupBy("token", "family", "group")
        .agg(F.min("size").alias("size"), F.max("partner_size").alias("partner_size"))
    )


def _candidate_families(prefixes: DataFrame) -> DataFrame:
    """Pairs of a ``group`` and a later ``family`` that may hold a link."""
    others = checkpoint(
        prefixes.groupBy("token", col("family").alias("other")).agg(
            F.min("size").alias("other_size"),
            F.max("partner_size").alias("other_partner_size"),
        )
    )
    return (
        salted_join(prefixes, others, ["token"], "other")
        .filter(
            "family < other AND size <= other_partner_size AND other_size <= partner_size"
        )
        .selectExpr("group", "other AS family")
        .distinct()
    )


def _qualifying_queries(
    groups: DataFrame, prefixes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """The ``queries`` from one group whose overlap with the union of a target ``group`` is enough for a link."""
    least, whole = settings.fraction
    bound = "size(array_intersect(union, query.tokens))"
    least_sizes = f"size(query.tokens) + greatest(smallest, {least}L * size(query.tokens) div {whole})"
    qualifying = expr(
        f"filter(members, query -> {least + whole}L * {bound} >= {least}L * ({least_sizes}))"
    )
    unions = lookup(_candidate_families(prefixes)).join(
        groups.selectExpr("family", "group AS target", "union", "smallest"), "family"
    )
    return (
        unions.join(groups.select("group", "members"), "group")
        .select(col("target").alias("group"), once(qualifying).alias("queries"))
        .filter("size(queries) > 0")
    )


def _intersection_sizes(queries: pa.Array, members: pa.Array) -> np.ndarray:
    """The sizes of all intersections of two lists of sets, as products of their token incidence matrices."""
    sides = [
        (side.flatten().to_numpy(), np.repeat(np.arange(len(side)), _sizes(side)))
        for side in (queries, members)
    ]
    common = np.intersect1d(sides[0][0], sides[1][0])
    columns = [
        pc.index_in(pa.array(tokens), pa.array(common)).fill_null(-1).to_numpy()
        for tokens, _ in sides
    ]
    overlaps = np.zeros((len(queries), len(members)), np.int64)
    for low in range(0, len(common), _TOKENS_PER_MATMUL):
        width = min(_TOKENS_PER_MATMUL, len(common) - low)
        incidences = [
            np.zeros((height, width), np.float32) for height in overlaps.shape
        ]
        for incidence, (_, owners), column in zip(
            incidences, sides, columns, strict=True
        ):
            inside = (column >= low) & (column < low + width)
            incidence[owners[inside], column[inside] - low] = 1
        overlaps += (incidences[0] @ incidences[1].T).astype(np.int64)
    return overlaps


def _sizes(sets: pa.Array) -> np.ndarray:
    return pc.list_value_length(sets).to_numpy().astype(np.int64)


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The indices of a spanning forest's edges. Each part takes an edge to a lower part, until none is left."""
    nodes, ends = np.unique(np.stack([left, right]), return_inverse=True)
    parts = np.arange(len(nodes))
    chosen = [np.zeros(0, np.int64)]
    while len(crossing := np.flatnonzero(parts[ends[0]] != parts[ends[1]])):
        lower, higher = np.sort(parts[ends[:, crossing]], axis=0)
        merging, first = np.unique(higher, return_index=True)
        parts[merging] = lower[first]
        chosen.append(crossing[first])
        while (parts != parts[parts]).any():
            parts = parts[parts]
    return np.concatenate(chosen)


def _open_groups(
    tiles: DataFrame, settings: JoinSettings, every_link: bool
) -> DataFrame:
    least, whole = settings.fraction

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            for queries, members in zip(
                batch["queries"], batch["members"], strict=True
            ):
                (query_ids, query_sets), (member_ids, member_sets) = (
                    queries.values.flatten(),
                    members.values.flatten(),
                )
                overlaps = _intersection_sizes(query_sets, member_sets)
                unions = _sizes(query_sets)[:, None] + _sizes(member_sets) - overlaps
                rows, columns = np.nonzero(whole * overlaps >= least * unions)
                a = query_ids.to_numpy()[rows]
                b = member_ids.to_numpy()[columns]
                kept = slice(None) if every_link else _spanning_forest(a, b)
                yield [a[kept], b[kept], (overlaps / unions)[rows[kept], columns[kept]]]

    return map_batches(
        tiles.select("queries", "members"),
        compare,
        "a bigint, b bigint, similarity double",
    )


def _compute_edges(
    groups: DataFrame, visitors: DataFrame, settings: JoinSettings, every_link: bool
) -> DataFrame:
    """Open each group for the ``queries`` that visit it, and for its own members unless they are joined already."""
    across = visitors.join(groups.select("group", "members"), "group")
    within = groups.filter("NOT joined AND size(members) > 1").selectExpr(
        "group", "members AS queries", "members"
    )
    tiles = widen(across.unionByName(within), "group", expr("array_min(queries.id)"))
    joined = groups.filter("joined").selectExpr(
        "array_union(members.id, array(hub)) AS ids"
    )
    stars = joined.selectExpr("array_min(ids) AS a", "explode(ids) AS b")
    return _open_groups(tiles, settings, every_link).unionByName(
        stars, allowMissingColumns=True
    )


def _find_hot_token_groups(prefixes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Each ``group`` that stands in a crowd, with its ``family`` and the token of its largest ``crowd``."""
    mixed = expr("min(xxhash64(family)) < max(xxhash64(family)) AS mixed")
    tokens = prefixes.groupBy("token").agg(count("*").alias("groups"), mixed)
    crowded = prefixes.join(
        lookup(tokens.filter(f"mixed AND groups > {settings.crowd_groups}")), "token"
    )
    return checkpoint(
        crowded.groupBy("group", "family").agg(
            expr("max(struct(groups, token)).token AS crowd")
        )
    )


def _merge_hot_token_groups(
    groups: DataFrame, crowds: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Compare each crowd's groups in a ring. Returns the edges found, and the groups of their families cut anew.

    A group's members in its commonest component join that component's family, and the rest form a group of their own.
    Both name the group that they came from as ``parent``.
    """
    involved = groups.join(
        lookup(crowds.select("family").distinct()), "family", "left_semi"
    )
    ring = number_rows(
        crowds.withColumn("draw", xxhash64("group")), ["draw", "group"], ["crowd"]
    )
    before = ring.selectExpr(
        "crowd",
        "(position + 1) % total AS position",
        "group AS visitor",
        "family AS own",
    )
    neighbours = lookup(
        ring.join(before, ["crowd", "position"])
        .filter("family != own")
        .select("group", "visitor")
    )
    visitors = (
        involved.selectExpr("group AS visitor", "members AS queries")
        .join(neighbours, "visitor")
        .drop("visitor")
    )
    components = connected_components(
        _compute_edges(involved, visitors, settings, every_link=False)
    )
    majorities = lookup(
        involved.selectExpr("group", "explode(members.id) AS node")
        .join(components, "node", "left")
        .groupBy("group", coalesce("component", "node").alias("hub"))
        .agg(collect_list("node").alias("ids"))
        .groupBy("group")
        .agg(expr("max(struct(size(ids) AS size, hub, ids)) AS majority")),
        8 * col("majority.size"),
    )
    inside = "array_contains(majority.ids, member.id)"
    halves = f"""stack(2,
        concat(group, X'01'), binary(string(majority.hub)), true, filter(members, member -> {inside}),
        concat(group, X'00'), concat(group, X'00'), false, filter(members, member -> NOT {inside})
    ) AS (group, family, joined, members)"""
    cut = involved.join(majorities, "group").selectExpr(
        "group AS parent", "majority.hub", halves
    )
    return components.toDF("a", "b"), _with_unions(cut.filter("size(members) > 0"))


def _find_links(
    distinct: DataFrame, settings: JoinSettings, every_link: bool
) -> DataFrame:
    """All links between distinct sets, or else a few edges that connect the same sets."""
    groups = _partition_into_groups(distinct, settings, every_link)
    prefixes = _prefixes(groups, settings)
    if every_link or (crowds := _find_hot_token_groups(prefixes, settings)).isEmpty():
        return _compute_edges(
            groups,
            _qualifying_queries(groups, prefixes, settings),
            settings,
            every_link,
        )

    merged, recut = _merge_hot_token_groups(groups, crowds, settings)
    heirs = lookup(
        recut.selectExpr("parent AS group", "group AS heir", "family AS heir_family")
    )
    groups = groups.join(heirs, "group", "left_anti").unionByName(recut.drop("parent"))
    # What bounds a group also bounds its parts, so the matrix need not be built again.
    prefixes = prefixes.join(heirs, "group", "left").selectExpr(
        "token",
        "size",
        "partner_size",
        "coalesce(heir, group) AS group",
        "coalesce(heir_family, family) AS family",
    )
    edges = _compute_edges(
        groups, _qualifying_queries(groups, prefixes, settings), settings, every_link
    )
    return edges.unionByName(merged, allowMissingColumns=True)


def _join_to_documents(sets: DataFrame, by_digest: DataFrame, name: str) -> DataFrame:
    """Hand the column ``name`` from sets to their documents. A document that links to none has its own id there."""
    rows = sets.selectExpr(
        "doc_id", "size AS n_shingles", "if(doc_id IS NULL, NULL, digest) AS digest"
    )
    alone = rows.filter("digest IS NULL").withColumn(name, col("doc_id"))
    return (
        rows.join(by_digest.select("digest", name), "digest")
        .unionByName(alone)
        .drop("digest")
    )


def jaccard_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarityJoin:
    """Every pair of different shingle sets whose Jaccard similarity reaches the threshold, and who has which set.

    Odd rows are treated as in :func:`near_duplicate_components`. Prefer that where the classes are all that matters:
    here the result itself grows with the square of a family of near copies.
    """
    sets = build_shingle_sets(docs, settings.shingle_words, settings.threshold)
    distinct = _distinct_sets(sets)
    links = _find_links(distinct, settings, every_link=True).filter("a != b")
    return SimilarityJoin(
        _join_to_documents(
            sets, distinct.withColumnRenamed("id", "representative"), "representative"
        ),
        links.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
        ).distinct(),
    )


def near_duplicate_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that it reaches through links.

    A text that is null or has no word has no shingles and links to nothing. Every row gives one row, and repeated rows
    are copies. Should two different sets have the same smallest ``doc_id``, they count as linked. A row without an id
    links to nothing and has no component. An empty table gives no rows, and other columns are ignored.
    """
    sets = build_shingle_sets(docs, settings.shingle_words, settings.threshold)
    distinct = _distinct_sets(sets)
    components = connected_components(_find_links(distinct, settings, every_link=False))
    classes = distinct.select("digest", "id").join(
        components, col("id") == col("node"), "left"
    )
    classes = lookup(
        classes.select("digest", coalesce("component", "id").alias("component_id"))
    )
    return _join_to_documents(sets, classes, "component_id")
