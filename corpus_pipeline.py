"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import stages
from vitrine.llm.tables import read_corpus_table

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("source_mix", stages.mix_to_weights),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each stage's output to ``out_dir``."""
    return stages.run_stages(
        spark, STAGES, read_corpus_table(spark, sf_dir, "documents"), sf_dir, out_dir
    )
