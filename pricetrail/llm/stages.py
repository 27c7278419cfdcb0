"""Pipeline stages that apply the operators to documents and return the remaining documents.

Each stage takes the Spark session, the documents and the folder containing the other tables. All
stages except packing preserve the input columns and update ``n_chars`` when they modify a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, when

from pricetrail.llm.corpus import deduplicate_by_id
from pricetrail.llm.decontamination import decontaminate
from pricetrail.llm.jaccard_join import JaccardJoin
from pricetrail.llm.line_dedup import dedup_lines
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.queries import default_tokenizer, read
from pricetrail.llm.toxicity import fit_toxicity

TOXICITY_THRESHOLD = 0.5
MAX_CONTAMINATED_SHARE = 0.5


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in ``folder``.

    Rows are scored independently, even with null or duplicate ids. Retained rows are unchanged.
    """
    labels = read(spark, folder, "labels").select("doc_id", col("toxic").alias("label"))
    scores = fit_toxicity(read(spark, folder, "documents"), labels).score(documents)
    return scores.filter(col("score") < TOXICITY_THRESHOLD).select("document.*")


def drop_repeated_lines(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left with none.

    Null and blank texts are unchanged. Ids are deduplicated by :func:`deduplicate_by_id`.
    """
    deduplicated = dedup_lines(documents)
    return _apply_clean_text(
        deduplicated.filter("n_lines = 0 OR n_lines > n_exact + n_near"), documents
    )


def drop_near_copies(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each connected component.

    Documents are linked by a Jaccard similarity of at least 0.8 on 5-word shingles. All null and
    blank texts are kept. Ids are deduplicated by :func:`deduplicate_by_id`.
    """
    documents = deduplicate_by_id(documents)
    components = JaccardJoin(documents, shingle_words=5, threshold=0.8).components()
    duplicates = components.filter("doc_id != component_id").select("doc_id")
    return documents.join(
        duplicates.hint("shuffle_hash"), documents.doc_id == duplicates.doc_id, "anti"
    )


def drop_benchmark_passages(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents with over half of their words contaminated.

    Rows are checked independently, even with null or duplicate ids. Null and empty texts are kept.
    """
    decontaminated = decontaminate(documents, read(spark, folder, "benchmark"))
    is_mostly_clean = col("n_hit") <= MAX_CONTAMINATED_SHARE * col("n_words")
    return _apply_clean_text(decontaminated.filter(is_mostly_clean), documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack 1,024-token sequences with :func:`pack_documents` and checksum each piece's token ids."""
    return pack_documents(documents, default_tokenizer()).withColumn(
        "ids_crc32", crc32("ids")
    )


def _apply_clean_text(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Flatten the ``document`` struct, replacing its text with ``clean_text`` where they differ."""
    updated = col("document").withField("text", col("clean_text"))
    if "n_chars" in source_df.columns:
        length = F.length("clean_text").cast(source_df.schema["n_chars"].dataType)
        updated = updated.withField("n_chars", length)
    document = when(col("clean_text") != col("document.text"), updated)
    return df.select(coalesce(document, "document").alias("document")).select(
        "document.*"
    )
