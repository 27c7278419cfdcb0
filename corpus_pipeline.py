"""Five-stage pipeline that turns raw documents into packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.llm import stages
from pricetrail.llm.corpus import materialize
from pricetrail.llm.queries import read

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_repeated_lines),
    ("jaccard_join", stages.drop_near_copies),
    ("decontamination", stages.drop_benchmark_passages),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
