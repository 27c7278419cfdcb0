"""Parsing and validation of the bank's daily XML exchange rate documents.

Documents are accepted or rejected as a whole: one invalid entry invalidates the document, and
documents for the same date are never merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    decode,
    exists,
    explode,
    format_string,
    from_xml,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    to_date,
    transform,
    translate,
    try_validate_utf8,
    when,
    xxhash64,
)

from pricetrail.functions.parsing import (
    null_if_empty,
    parse_dotted_date,
    parse_rate_number,
)
from pricetrail.operators.aggregates import latest_per_key
from pricetrail.schemas import INT, QUOTE, RATE, RATE_DOCUMENTS
from pricetrail.sources.files import Location, modified_at

GOOD = "good"
_HTTP_OK = 200

# Field names follow the bank's XML format. from_xml ignores the root's name and any trailing
# content, so each document is wrapped in an envelope that ends with a <complete> element.
# The envelope also holds the root's Date, which from_xml cannot distinguish from date or <_Date>.
_ENVELOPE_SCHEMA = """
    _Date string,
    ValCurs array<struct<
        _Date: string,
        Valute: array<struct<
            CharCode: string, Nominal: string, Name: string, Value: string, VunitRate: string>>>>,
    complete string,
    _corrupt_record string
"""

# XML grammar for the content around the root element, which from_xml does not validate.
_SPACE = r"[ \t\r\n]"
_EQUALS = rf"{_SPACE}*+={_SPACE}*+"
_NAME = r"[\p{L}_:][\p{L}\p{M}\p{N}_:.\xB7-]*+"
_LITERAL = r"""(?:"[^"]*+"|'[^']*+')"""
_DECLARATION = (
    rf"""<\?xml{_SPACE}++version{_EQUALS}(?<v>["'])1\.\d+\k<v>"""
    rf"""(?:{_SPACE}++encoding{_EQUALS}(?<e>["'])[A-Za-z][\w.-]*\k<e>)?"""
    rf"""(?:{_SPACE}++standalone{_EQUALS}(?<s>["'])(?:yes|no)\k<s>)?{_SPACE}*+\?>"""
)
_COMMENT = r"<!--(?:[^-]++|-(?!-))*+-->"
_INSTRUCTION = (
    rf"<\?(?!(?i:xml)(?:{_SPACE}|\?)){_NAME}(?:{_SPACE}(?:[^?]++|\?(?!>))*+)?\?>"
)
_XML_MISC = rf"(?:{_SPACE}++|{_COMMENT}|{_INSTRUCTION})"
_MARKUP = rf"""<!(?:ELEMENT|ATTLIST|ENTITY|NOTATION){_SPACE}(?:[^<>"']++|{_LITERAL})++>|%{_NAME};"""
_DOCTYPE = (
    rf"<!DOCTYPE{_SPACE}++{_NAME}"
    rf"(?:{_SPACE}++(?:SYSTEM|PUBLIC{_SPACE}++{_LITERAL}){_SPACE}++{_LITERAL})?{_SPACE}*+"
    rf"(?:\[(?:{_XML_MISC}|{_MARKUP})*+\]{_SPACE}*+)?>"
)
_ONLY_LEGAL_CHARACTERS = r"(?=[^\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]*+\z)"
_PROLOG = rf"\x{{FEFF}}?(?:{_DECLARATION})?{_XML_MISC}*+(?:{_DOCTYPE}{_XML_MISC}*+)?"
_ROOT = r"<ValCurs(?:\s[^<]*)?/>|<ValCurs[\s>].*?</ValCurs\s*>"
_DOCUMENT = rf"(?s)\A{_ONLY_LEGAL_CHARACTERS}{_PROLOG}({_ROOT}){_XML_MISC}*+\z"
_ROOT_GROUP = 4
_ROOT_DATE = (
    rf"\A<ValCurs(?:\s++{_NAME}{_EQUALS}{_LITERAL})*?(\s++Date{_EQUALS}{_LITERAL})"
)

# XML is case-sensitive but from_xml is not, so rename <valute> to stop it matching <Valute>.
_ENTRY_ELEMENTS = "Valute|CharCode|Nominal|Name|Value|VunitRate"
_WRONG_CASE = rf"(</?)(?!{_ENTRY_ELEMENTS})(?=(?i:{_ENTRY_ELEMENTS})[\s/>])"


def read_fetches(spark: SparkSession, location: str) -> DataFrame:
    """Read raw documents from an ``.xml`` file, a folder of XML files, or a Parquet fetch log."""
    if not any(
        name.endswith(".xml") for name in [location, *Location(spark, location).names()]
    ):
        return spark.read.schema(RATE_DOCUMENTS).parquet(location)
    return spark.read.load(location, "binaryFile", pathGlobFilter="*.xml").select(
        xxhash64("path").alias("fetch_id"),
        to_date(modified_at()).alias("requested_date"),
        modified_at().alias("fetched_at"),
        lit(_HTTP_OK).alias("http_status"),
        _decode_payload(col("content")).alias("payload"),
    )


def _decode_payload(content: Column) -> Column:
    """Decode ``content`` as UTF-8, falling back to windows-1251.

    The bank sends windows-1251, but saved copies are often UTF-8 with the same XML declaration.
    """
    non_ascii_bytes = bytes(range(128, 256))
    cp1251_text = translate(
        decode(content, "ISO-8859-1"),
        non_ascii_bytes.decode("latin-1"),
        non_ascii_bytes.decode("windows-1251", errors="replace"),
    )
    return coalesce(try_validate_utf8(content.cast("string")), cp1251_text)


def extract_documents(fetches: DataFrame) -> DataFrame:
    """Parse ``payload`` into a ``document`` struct of raw strings, or null if it is malformed."""
    root = regexp_extract(coalesce("payload", lit("")), _DOCUMENT, _ROOT_GROUP)
    envelope = format_string(
        "<envelope%s>%s<complete>yes</complete></envelope>",
        regexp_extract(root, _ROOT_DATE, 1),
        regexp_replace(root, _WRONG_CASE, "$1other-"),
    )
    # Wrap from_xml in explode so it runs once. Otherwise each pushed-down filter would repeat it.
    parsed = fetches.withColumn(
        "xml", explode(array(from_xml(envelope, _ENVELOPE_SCHEMA)))
    )
    xml = col("xml")
    is_well_formed = xml["complete"].isNotNull() & xml["_corrupt_record"].isNull()
    document = when(is_well_formed & (size(xml["ValCurs"]) == 1), xml["ValCurs"][0])
    return parsed.withColumn(
        "document", document.withField("_Date", xml["_Date"])
    ).drop("xml")


def _parse_entry(entry: Column) -> Column:
    return struct(
        null_if_empty(entry["CharCode"]).alias("currency"),
        null_if_empty(entry["Name"]).alias("currency_name"),
        parse_rate_number(entry["Nominal"], INT).alias("nominal"),
        parse_rate_number(entry["Value"], QUOTE).alias("quoted_value"),
        parse_rate_number(entry["VunitRate"], RATE).alias("unit_rate"),
    )


def validate_documents(fetches: DataFrame) -> DataFrame:
    """Return a validation ``verdict`` per fetch, plus ``rate_date`` and ``entries`` if valid."""
    documents = extract_documents(fetches).withColumns(
        {
            "rate_date": parse_dotted_date(col("document._Date")),
            "entries": transform("document.Valute", _parse_entry),
        }
    )
    fetch_ok = col("http_status").eqNullSafe(_HTTP_OK) & (
        coalesce("payload", lit("")) != ""
    )
    has_bad_entry = exists(
        "entries", lambda entry: entry.currency.isNull() | entry.unit_rate.isNull()
    )
    status = (
        when(~fetch_ok, "no_response")
        .when(col("document").isNull(), "malformed")
        .when(col("rate_date").isNull(), "bad_date")
        .when(col("entries").isNull(), "empty")
        .when(has_bad_entry, "bad_entry")
        .otherwise(GOOD)
    )
    is_valid = col("verdict") == GOOD
    return documents.withColumn("verdict", status).select(
        "fetch_id",
        "requested_date",
        "fetched_at",
        "verdict",
        when(is_valid, col("rate_date")).alias("rate_date"),
        when(is_valid, col("entries")).alias("entries"),
    )


def latest_valid_documents(validated: DataFrame) -> DataFrame:
    """Return the most recently fetched valid document for each ``rate_date``."""
    latest = max_by(
        struct("fetched_at", "fetch_id", "entries"), struct("fetched_at", "fetch_id")
    )
    per_date = validated.groupBy("rate_date").agg(latest.alias("latest"))
    return per_date.select("rate_date", "latest.*").filter(col("entries").isNotNull())


def extract_rates(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per date and currency.

    Expects one document per date. If a currency code is duplicated, its last entry is kept.
    """
    entries = documents.select(
        "rate_date", posexplode("entries").alias("place", "entry")
    )
    return latest_per_key(
        entries.select("rate_date", "place", "entry.*"),
        ["rate_date", "currency"],
        ["place"],
        ["currency_name", "nominal", "quoted_value", "unit_rate"],
    ).drop("place")


def daily_rates(fetches: DataFrame) -> DataFrame:
    """Return one set of typed rates per date. ``unit_rate`` is in roubles per currency unit."""
    return extract_rates(latest_valid_documents(validate_documents(fetches)))


def audit_documents(validated: DataFrame) -> DataFrame:
    """Report each fetch's validation result and whether it supplies the rates for its date."""
    selected = latest_valid_documents(validated).select(
        "fetch_id", lit(True).alias("is_used")
    )
    return validated.join(selected, "fetch_id", "left").select(
        "fetch_id",
        "requested_date",
        "verdict",
        "rate_date",
        array_size("entries").cast("bigint").alias("n_entries"),
        col("is_used").isNotNull().alias("is_used"),
    )


def bad_documents(validated: DataFrame) -> DataFrame:
    """Return the fetches that failed validation, with the rejection reason."""
    return validated.filter(col("verdict") != GOOD).drop("rate_date", "entries")
