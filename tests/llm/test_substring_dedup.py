import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm import queries, screening
from pricetrail.llm.substring_dedup import remove_repeated_passages
from pricetrail.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    deduplicate_by_id,
    random_text,
    sample_rows,
    make_rng,
)


def brute_force(rows, window):
    """Return the removed spans and retained bytes for each document."""
    seen, expected = set(), {}
    for doc_id, text in deduplicate_by_id(rows).items():
        data = text.encode()
        ngrams = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                removal_mask[start : start + window] = b"\1" * window
        seen.update(ngrams)
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        expected[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained
    return expected


def run_substring_dedup(spark, rows, **options):
    result = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, rows), **options)
    )
    return {
        i: (list(map(tuple, row.spans)), bytes(row.kept)) for i, row in result.items()
    }


def make_overlapping_rows():
    rng = make_rng()
    passages = [random_text(rng, count) for count in (2, 4, 9, 30, 200)] + [
        "ab" * 90,
        "\0" * 70,
    ]
    texts = [
        " ".join(
            rng.choice([rng.choice(passages), random_text(rng, 8)])
            for _ in range(n_parts)
        )
        for n_parts in [*range(1, 7)] * 10
    ]
    long_text = random_text(rng, 6000)
    texts += [long_text, long_text[5000:30000], *texts[:5]]
    return [
        *zip(rng.sample(range(800), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
    ]


BYTE_FRAGMENTS = st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"])


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(BYTE_FRAGMENTS, max_size=60), st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_naive_sort(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(prefixes[max(i - 1, 0) : i + 1]))
        for i in range(len(prefixes))
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist()[1:] == expected_lcp[1:]


@pytest.mark.parametrize(("window", "shard_bytes"), [(50, 1 << 20), (17, 3000)])
def test_matches_brute_force_for_any_shard_size(spark, window, shard_bytes):
    rows = make_overlapping_rows()
    assert run_substring_dedup(
        spark, rows, window=window, shard_bytes=shard_bytes
    ) == brute_force(rows, window)


def test_matches_brute_force_with_skewed_anchors_and_full_buckets(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr(screening, "_RUNS_AT_ONCE", 100)
    rows = make_overlapping_rows()
    assert run_substring_dedup(spark, rows, shard_bytes=1500) == brute_force(rows, 50)


def test_ignores_matches_across_boundaries_and_within_same_document(spark):
    rows = [
        (1, "abcdefgh"),
        (2, "ijklmnop"),
        (3, "efghijkl 12345678 12345678"),
        (4, "xabcdefghx"),
    ]
    retained = {
        doc_id: data
        for doc_id, (_, data) in run_substring_dedup(spark, rows, window=8).items()
    }
    assert retained == {
        1: b"abcdefgh",
        2: b"ijklmnop",
        3: b"efghijkl 12345678 12345678",
        4: b"xx",
    }


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == {}


def test_query_on_sample_documents(spark, data_dir):
    rows = sample_rows(data_dir)
    result = collect_by_id(queries.repeated_passages(spark, f"{data_dir}/sf0.001"))
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert {doc_id: tuple(row[1:]) for doc_id, row in result.items()} == {
        i: (
            sizes[i],
            sizes[i] - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for i, (spans, retained) in brute_force(rows, 50).items()
    }
