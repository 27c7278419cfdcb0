import pytest

from pricetrail.llm import queries
from pricetrail.llm.licenses import UNKNOWN, fit_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    random_text,
    sample_rows,
    make_rng,
)
from tests.support import assert_same_rows

# Synthetic notices. None matches a template verbatim.
LICENSE_NOTICES = {
    "Copyright 2020 A. Person. This code is released under the MIT license.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "you can modify it under the terms of the GNU General Public License as published": "GPL",
    "The library is distributed under the GNU Lesser General Public License v3.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "Text is available under CC BY-SA 3.0; more terms may apply.": "CC-BY-SA",
    "The data are published under CC BY 4.0.": "CC-BY",
    "© 2021 Some Firm. ALL RIGHTS RESERVED.": "proprietary",
    "A plumber must be licensed under the law of the state.": UNKNOWN,
    "They studied at MIT and later wrote about the Apache helicopter.": UNKNOWN,
    "Released under the Quokka Community License.": UNKNOWN,
    "All seats are reserved, and rights of way apply.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    rng = make_rng()
    return fit_licenses(
        make_documents_df(
            spark, [*((i, random_text(rng, 30)) for i in range(50)), *EDGE_CASE_ROWS]
        )
    )


def test_classifies_unseen_notices_and_ignores_incidental_mentions(spark, model):
    rng = make_rng()
    rows = [
        (i, f"{random_text(rng, 20)}\n{notice} {random_text(rng, 9)}")
        for i, notice in enumerate(LICENSE_NOTICES)
    ]
    result = model.scan(make_documents_df(spark, rows))
    assert [row.license for row in result.orderBy("doc_id").collect()] == list(
        LICENSE_NOTICES.values()
    )
    assert "Exchange" not in get_executed_plan(result)


def test_finds_all_notices_in_long_document(spark, model):
    filler = random_text(make_rng(), 500_000)
    text = f"All rights reserved.\n\n{filler}\n{filler} Released under the MIT License."
    row = model.scan(make_documents_df(spark, [(1, text)])).first()
    assert row.families == ["MIT", "proprietary"]
    assert [(n.paragraph, n.family) for n in row.notices] == [
        (0, "proprietary"),
        (3, "MIT"),
    ]


def test_edge_case_rows_have_unknown_license(spark, model):
    rows = model.scan(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert_same_rows(
        rows, [(doc_id, UNKNOWN, None, [], []) for doc_id, _ in EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        fit_licenses(make_documents_df(spark, []))
        .scan(make_documents_df(spark, []))
        .collect()
        == []
    )


def test_query_finds_notices_in_sample_documents(spark, data_dir):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    result = collect_by_id(queries.license_notices(spark, f"{data_dir}/sf0.001"))
    for doc_id, text in sample_rows(data_dir):
        assert result[doc_id].families == [
            family for family, phrase in phrases.items() if phrase in text
        ]
