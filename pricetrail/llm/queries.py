"""Queries that run each corpus operator on a folder of tables with production parameters.

The folder contains ``documents``, ``labels``, ``pages`` and ``benchmark`` as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from pricetrail.llm.decontamination import decontaminate
from pricetrail.llm.exact_dedup import ExactDeduplicator
from pricetrail.llm.jaccard_join import JaccardJoin
from pricetrail.llm.licenses import fit_licenses
from pricetrail.llm.line_dedup import dedup_lines
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.quality import fit_quality
from pricetrail.llm.substring_dedup import remove_repeated_passages
from pricetrail.llm.toxicity import fit_toxicity
from pricetrail.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from pricetrail.sources.scratch import create_scratch_folder
from pricetrail.sources.tables import table_path

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table_name))


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of ids from training."""
    documents = read(spark, folder, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_toxicity(
        documents, _read_labels(spark, folder, "toxic").filter(~is_held_out)
    )
    return _to_predictions(model.score(documents), is_held_out, 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality, holding out 25% of ids from training."""
    documents = read(spark, folder, "documents")
    is_held_out = _assign_fold(4) == 2
    model = fit_quality(
        documents, _read_labels(spark, folder, "quality").filter(~is_held_out)
    )
    return _to_predictions(model.score(documents), is_held_out, 0.7)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats after removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_passages(read(spark, folder, "documents"), window=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    source_path = table_path(folder, "documents")
    checkpoint_dir = create_scratch_folder(spark, "exact-copies")
    return ExactDeduplicator(spark, source_path, checkpoint_dir).update().verdicts()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by :data:`URL_RULES` or by similarity to pages that match a rule."""
    return filter_urls(read(spark, folder, "pages"), URL_RULES)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license families declared in each document."""
    documents = read(spark, folder, "documents")
    return fit_licenses(documents).scan(documents)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates into connected components (Jaccard 0.85 on 4-word shingles)."""
    jaccard_join = JaccardJoin(
        read(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )
    return jaccard_join.components().select(
        "doc_id", "n_shingles", "component_id", "representative_id"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within one edit of an earlier line from each document."""
    return dedup_lines(read(spark, folder, "documents")).drop("document")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    chunks = pack_documents(
        read(spark, folder, "documents"), default_tokenizer(), sequence_length=1024
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: matched words and items."""
    overlaps = decontaminate(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read(spark, folder, "labels").select("doc_id", col(label_col).alias("label"))


def _to_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
