"""Named queries that run the source parsers over a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode

from pricetrail.functions.parsing import parse_number, parse_rate_number, split_fields
from pricetrail.schemas import PRICE, PRICE_LIST, RATE, SNAPSHOT
from pricetrail.sources import bucket, rate_documents
from pricetrail.sources.delimited import drop_header_lines, parse_lines
from pricetrail.sources.scratch import reliable_checkpoint
from pricetrail.sources.tables import read_table


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse manually entered snapshot lines into typed rows with a validation status."""
    lines = drop_header_lines(read_table(spark, folder, "upload_lines")).filter(
        col("line_text") != ""
    )
    source = col("file_name").alias("source_filename")
    return parse_lines(lines, SNAPSHOT, ",").select(
        "line_id", source, *SNAPSHOT.names, "status"
    )


def csv_scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the semicolon-delimited price list into typed rows with a validation status."""
    lines = drop_header_lines(read_table(spark, folder, "price_list_lines"))
    return parse_lines(lines, PRICE_LIST, ";").select(
        "line_id", *PRICE_LIST.names, "status"
    )


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw price string in the price list with its parsed numeric value."""
    raw_price = get(
        split_fields(col("line_text"), ";"), PRICE_LIST.names.index("price_usd")
    )
    lines = drop_header_lines(read_table(spark, folder, "price_list_lines"))
    prices = lines.select("line_id", raw_price.alias("price_text"))
    return prices.withColumn("price_usd", parse_number(col("price_text"), PRICE))


def newest_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot file, which the next load would ingest."""
    return bucket.get_latest_file(read_table(spark, folder, "snapshot_files"))


def xml_rates_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return one set of typed exchange rates per date from the valid documents."""
    return rate_documents.daily_rates(read_table(spark, folder, "rate_documents"))


def rate_document_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each fetched document's validation result, including any rejection reason."""
    validated = rate_documents.validate_documents(
        read_table(spark, folder, "rate_documents")
    )
    return rate_documents.audit_documents(reliable_checkpoint(validated))


def xml_column_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw currency code and rate from every entry of each well-formed document."""
    documents = rate_documents.extract_documents(
        read_table(spark, folder, "rate_documents")
    )
    entries = documents.select(
        "fetch_id", posexplode("document.Valute").alias("at", "entry")
    )
    return entries.select(
        "fetch_id",
        (col("at") + 1).alias("entry_no"),
        col("entry.CharCode").alias("currency"),
        col("entry.VunitRate").alias("rate_text"),
    )


def decimal_comma_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw rate string with its parsed value. A null rate invalidates its document."""
    entries = xml_column_extract(spark, folder)
    return entries.withColumn("unit_rate", parse_rate_number(col("rate_text"), RATE))
