import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm.automaton import UNKNOWN, SuffixAutomaton
from pricetrail.llm.decontamination import MatchLimits, decontaminate
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    random_text,
    make_rng,
)
from tests.support import assert_same_rows


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items, limits):
    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(limits.words, math.ceil(limits.coverage * len(item_tokens)))
        ngrams = {
            tuple(item_tokens[i : i + size]) for i in range(len(item_tokens) - size + 1)
        } - {()}
        for start in (
            i for i in range(len(tokens)) if tuple(tokens[i : i + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            item_ids.add(item_id)
    return len(tokens), len(hit_positions), sorted(map(str, item_ids - {None}))


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=12), max_size=4),
    st.lists(st.integers(-1, 2), max_size=30),
    st.sampled_from([1, 40]),
)
def test_automaton_tracks_the_longest_match(items, words, repeats):
    vocabulary = {word for item in items for word in item}
    words = [word if word in vocabulary else UNKNOWN for word in words] * repeats
    ngrams = {
        tuple(item[a:b]) for item in items for b in range(13) for a in range(b)
    } | {()}
    expected = [
        max(
            n
            for n in range(min(stop, 12) + 1)
            if tuple(words[stop - n : stop]) in ngrams
        )
        for stop in range(1, len(words) + 1)
    ]
    _, match_lengths = SuffixAutomaton(items, list(map(len, items))).walk(
        np.array(words, np.int64)
    )
    assert match_lengths.tolist() == expected


@pytest.mark.parametrize(
    ("limits", "automaton_bytes"), [(MatchLimits(), 10**6), (MatchLimits(6, 0.5), 300)]
)
def test_matches_brute_force(spark, limits, automaton_bytes):
    rng = make_rng()
    texts = [random_text(rng, count) for count in (1, 3, 9, 10, 11, 40)]
    texts += [texts[-1][60:], texts[1], "no " * 14, "", "?!", None]
    items = [*enumerate(texts, 5), (None, random_text(rng, 12))]

    def random_fragment():
        tokens = (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 1, 8]) :]
        return rng.choice([" ", ", ", "\n"]).join(tokens[: rng.randint(8, 40)])

    rows = [
        (
            i,
            f"{random_fragment()} {random_text(rng, i % 4)} {random_fragment().upper()}",
        )
        for i in range(120)
    ]
    rows += [(500, "no " * 3000 + random_text(rng, 20_000)), *EDGE_CASE_ROWS]
    result = decontaminate(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        limits,
        automaton_bytes,
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids").collect(),
        [(doc_id, *brute_force(text, items, limits)) for doc_id, text in rows],
    )


def test_removes_passages_without_shuffle_or_cross_document_matches(spark):
    rows = [(1, "Né: What IS two, plus two? Four"), (2, "what is two"), (3, "plus two")]
    result = decontaminate(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(7, "What is two plus two?")]),
    )
    assert "Exchange" not in get_executed_plan(result)
    assert_same_rows(
        result.select("doc_id", "clean_text", "longest_match").collect(),
        [(1, "Né: ? Four", 5), (2, "what is two", 3), (3, "plus two", 2)],
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    row = decontaminate(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (2, 0, [], "a b")
