"""The garment recommender."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.operators.catalog import filter_complete_items
from vitrine.operators.cosine_index import CosineIndex
from vitrine.operators.layout import prepare_lookup
from vitrine.operators.pools import SIDES, CandidatePools, PartitionedCatalog, Side
from vitrine.operators.tie_draws import StrataIndex
from vitrine.sources.keyed_tables import KeyedTable
from vitrine.sources.sinks import PARQUET
from vitrine.workspace import (
    mark_output_folder,
    read_file,
    run_concurrently,
    write_file,
)

QUERY_KEY = ("post_id", "side")

_MAX_SETTINGS_BYTES = 1024 * 1024


def mark_annotated(items: DataFrame, annotations: DataFrame) -> DataFrame:
    """Add an ``annotated`` flag for whether the item's image has an annotation file, which is required to show it."""
    annotated_files = annotations.selectExpr("file_id", "true AS annotated")
    return items.join(annotated_files, "file_id", "left").fillna(False, ["annotated"])


def _filter_eligible_items(items: DataFrame) -> DataFrame:
    return items.filter("annotated").select(
        "scope", "tokens", "item_id", "file_id", "category", "cap"
    )


class Recommender:
    """Serves single or batch requests from a catalog that is aggregated and indexed once.

    Each query is scored by TF-IDF cosine similarity over its own candidate pool, so queries are independent.
    """

    def __init__(
        self, shelves: PartitionedCatalog, k: int, index: CosineIndex | None = None
    ) -> None:
        self._shelves = shelves
        self._k = k
        self._saved_index = index

    @classmethod
    def prepare(
        cls,
        catalog: DataFrame,
        annotations: DataFrame,
        sides: Mapping[str, Side] = SIDES,
        k: int = 10,
        style_tokens: str = "whole",
    ) -> Recommender:
        """Build a recommender from the catalog. With ``style_tokens="split"``, style lists match on any shared style."""
        return cls(
            PartitionedCatalog.stock(
                mark_annotated(filter_complete_items(catalog), annotations),
                sides,
                style_tokens,
            ),
            k,
        )

    @cached_property
    def _index(self) -> CosineIndex:
        """The index of the catalog partitions that meet the minimum pool size, whose weights are query-independent."""
        if self._saved_index is not None:
            return self._saved_index
        return CosineIndex.build(
            _filter_eligible_items(self._shelves.full_items()),
            self._shelves.full_weights(),
            self._k,
        )

    @cached_property
    def _strata(self) -> StrataIndex:
        """The index for random tie-breaking over the same partitions as ``_index``, built lazily on first use."""
        return StrataIndex.build(
            _filter_eligible_items(self._shelves.full_items()),
            self._shelves.full_weights(),
            self._k,
        )

    def save(self, folder: str) -> None:
        """Save everything :meth:`load` needs to serve requests in any session, without the source catalog."""
        catalog = self._shelves
        spark = self._shelves.items.sparkSession
        mark_output_folder(spark, folder)
        # Clear the settings first so that an interrupted save cannot leave stale settings alongside the new tables.
        write_file(spark, f"{folder}/settings.json", b"")
        tables = {
            "blocks": self._index.blocks,
            "postings": self._index.postings,
            "token_counts": catalog.token_counts,
        }
        if catalog.facet_counts is not None:
            tables["facet_counts"] = catalog.facet_counts
        *table_metadata, _ = run_concurrently(
            spark,
            *(
                partial(table.save, f"{folder}/{name}")
                for name, table in tables.items()
            ),
            partial(PARQUET.write, catalog.items, f"{folder}/items", ["shelf"]),
        )
        settings = {
            "k": self._k,
            "shelves": {
                "sizes": catalog.sizes,
                "short": catalog.short,
                "style_tokens": catalog.style_tokens,
            },
            "items": catalog.items.schema.jsonValue(),
            "tables": dict(zip(tables, table_metadata, strict=True)),
        }
        write_file(spark, f"{folder}/settings.json", json.dumps(settings).encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Recommender:
        """Load the recommender saved in ``folder``, including its ``style_tokens`` setting.

        Tables are read lazily. A small batch reads only the counts and postings for its own tokens, and the blocks
        that it searches.
        """
        settings = json.loads(
            read_file(spark, f"{folder}/settings.json", _MAX_SETTINGS_BYTES)
        )
        tables = {
            name: KeyedTable.load(spark, f"{folder}/{name}", metadata)
            for name, metadata in settings["tables"].items()
        }
        items = PARQUET.read(
            spark, f"{folder}/items", StructType.fromJson(settings["items"])
        )
        catalog = PartitionedCatalog(
            items,
            tables["token_counts"],
            tables.get("facet_counts"),
            **settings["shelves"],
        )
        return cls(
            catalog,
            settings["k"],
            CosineIndex(tables["blocks"], tables["postings"], settings["k"]),
        )

    def recommend(
        self,
        queries: DataFrame,
        tie_seed: int | None = None,
        carry: Sequence[str] = (),
        key: Sequence[str] = QUERY_KEY,
    ) -> DataFrame:
        """Return the top items for each query as ``post_id, side, rank, item_id, file_id, category, score``.

        Args:
            queries: rows of ``post_id``, ``side``, ``segment``, ``style`` and ``material``. Read several times.
            tie_seed: seed for breaking ties randomly per post. If None, ties are broken by lowest item id.
            carry: additional catalog columns to return with each item. They are read for the whole catalog.
            key: columns that uniquely identify a query. Defaults to ``post_id`` and ``side``.
        """
        pools = CandidatePools(self._shelves, queries)
        query_tokens = pools.queries.select(*key, "scope", "tokens")
        widened_items = pools.widened_items()
        index, weights = run_concurrently(
            query_tokens.sparkSession,
            lambda: self._index if tie_seed is None else self._strata,
            lambda: pools.token_weights(widened_items),
        )
        if widened_items is not None:
            index = index.plus(
                index.build(_filter_eligible_items(widened_items), weights, self._k)
            )
        matches = (
            index.search(query_tokens, weights)
            if tie_seed is None
            else index.search(query_tokens, weights, key, tie_seed)
        )
        if carry:
            matches = matches.join(
                prepare_lookup(self._shelves.items.select("item_id", *carry)), "item_id"
            )
        return matches.select(
            *key, "rank", "item_id", "file_id", "category", "score", *carry
        )
