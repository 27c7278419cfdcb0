import random
from datetime import date
from xml.etree import ElementTree
from pricetrail.schemas import RATE_DOCUMENTS
from pricetrail.sources import rate_documents
from tests.support import fetch_row, make_df, rate_xml, collect_sorted_rows

VALID_RATE_XML = rate_xml("2024-03-01", USD="80,5", EUR="90")
PROLOG = VALID_RATE_XML[: VALID_RATE_XML.index("<ValCurs")]
ROOT = VALID_RATE_XML[VALID_RATE_XML.index("<ValCurs") :]


def verdicts(spark, payloads):
    fetch_rows = [
        fetch_row(fetch_id, "2024-03-01", payload)
        for fetch_id, payload in enumerate(payloads)
    ]
    validated_df = rate_documents.validate_documents(
        make_df(spark, RATE_DOCUMENTS, fetch_rows)
    )
    return [
        verdict
        for _, verdict in collect_sorted_rows(validated_df, "fetch_id", "verdict")
    ]


def test_validation_assigns_expected_verdicts(spark):
    # Synthetic test data: edge-case and deliberately corrupted documents.
    expected = {
        "\N{BYTE ORDER MARK}" + VALID_RATE_XML + "\n": "good",
        f"{PROLOG}<!-- a --><!DOCTYPE ValCurs>{ROOT}<!-- b -->": "good",
        VALID_RATE_XML.replace("USD", "<![CDATA[USD]]>").replace(
            '"01.03.2024"', "'01.03.2024'"
        ): "good",
        VALID_RATE_XML.replace(
            "<Nominal>1</Nominal>", "<Extra><Valute/></Extra>"
        ): "good",
        f"<!DOCTYPE ValCurs [<!ELEMENT ValCurs ANY><!-- ]> -->]>{ROOT}": "good",
        f"<!DOCTYPE ValCurs SYSTEM 'a>b'><?style x?>{ROOT}<!-- </ValCurs> -->": "good",
        VALID_RATE_XML.replace(
            " Date=", """ date="x" note=' Date="y"' Date = """
        ): "good",
        f"<?xml nonsense?>{ROOT}": "malformed",
        f"<!-- a -- b -->{ROOT}": "malformed",
        f"<!DOCTYPE>{ROOT}": "malformed",
        f"{ROOT}<?XML x?>": "malformed",
        VALID_RATE_XML.replace(" Date=", " date="): "bad_date",
        ROOT.replace(
            ' Date="01.03.2024" name="Test">', "><_Date>01.03.2024</_Date>"
        ): "bad_date",
        "": "no_response",
        " " + VALID_RATE_XML: "malformed",
        VALID_RATE_XML + "trailing": "malformed",
        VALID_RATE_XML + ROOT: "malformed",
        f"<html>{ROOT}</html>": "malformed",
        VALID_RATE_XML.replace("ValCurs", "ValCursX"): "malformed",
        VALID_RATE_XML.replace("Валюта", "a&nbsp;b"): "malformed",
        "<ValCurs/>": "bad_date",
        VALID_RATE_XML.replace("01.03.2024", "30.02.2024"): "bad_date",
        VALID_RATE_XML.replace("01.03.2024", "1.3.2024"): "bad_date",
        '<ValCurs Date="01.03.2024"/>': "empty",
        VALID_RATE_XML.replace("</ValCurs>", "<Valute/></ValCurs>"): "bad_entry",
        VALID_RATE_XML.replace("USD", " "): "bad_entry",
        VALID_RATE_XML.replace("CharCode", "charcode"): "bad_entry",
        VALID_RATE_XML.replace(
            "<VunitRate>90", "<VunitRate>9999999999,999999995"
        ): "bad_entry",
    }
    assert dict(zip(expected, verdicts(spark, expected), strict=True)) == expected


def test_malformed_verdict_matches_xml_parser(spark):
    def is_malformed(text):
        try:
            return ElementTree.fromstring(text).tag != "ValCurs"
        except ElementTree.ParseError:
            return True

    # Synthetic test data: random mutations of a valid document.
    rng, mutated_docs = random.Random(0), []
    fragments = [
        "",
        "<",
        ">",
        "&",
        '"',
        "/",
        "<a>",
        "</a>",
        "<a/>",
        "<!--",
        "<!-- -->",
        "</ValCurs>",
    ]
    for _ in range(1500):
        offset = rng.randrange(len(ROOT) + 1)
        mutated_docs.append(
            ROOT[:offset]
            + rng.choice(fragments)
            + ROOT[offset + rng.choice([0, 0, 1, 9]) :]
        )
    actual = dict(zip(mutated_docs, verdicts(spark, mutated_docs), strict=True))
    assert [
        text
        for text in mutated_docs
        if (actual[text] == "malformed") != is_malformed(text)
    ] == []
