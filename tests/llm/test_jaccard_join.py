from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pricetrail.llm import queries
from pricetrail.llm.count_tree import CountTree
from pricetrail.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    deduplicate_by_id,
    sample_rows,
    make_rng,
    words,
)


def shingles(text, width):
    tokens = text.encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force(rows, width, percent):
    sets = {
        doc_id: shingles(text, width)
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    edges = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    components = {doc_id: doc_id for doc_id in sets}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        components = {
            doc_id: low if label == high else label
            for doc_id, label in components.items()
        }
    return edges, {doc_id: (len(sets[doc_id]), components[doc_id]) for doc_id in sets}


def collect_components(df):
    return {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_id(df).items()
    }


def make_near_duplicate_rows():
    """Build duplicates and star- or chain-shaped edit clusters that share a passage and straddle the threshold."""
    rng = make_rng()
    passage = words(rng, 25)
    texts = [["Two", "words"], ["two\tWORDS"], ["two"], ["É"], ["é"]]
    for size in (12, 40, 70, 70, 150, 5000):
        variants = [words(rng, size) + passage]
        for _ in range(14):
            edited = list(rng.choice(variants[-2:] + variants[:1]))
            for _ in range(rng.randint(0, 1 + size // 50)):
                edited[rng.randrange(len(edited))] = words(rng, 1)[0]
            variants.append(edited)
        texts += variants
    return [
        *zip(rng.sample(range(800), len(texts)), map(" ".join, texts), strict=True),
        *EDGE_CASE_ROWS,
    ]


def test_tree_finds_exactly_the_points_within_the_bound():
    rng = np.random.default_rng(0)
    points = rng.poisson(rng.integers(1, 30, (700, 1)), (700, 8)) + 1
    tree = CountTree(points)
    for point in points[:60]:
        overlap = np.minimum(points, point).sum(axis=1)
        within_bound = 5 * overlap >= 4 * np.maximum(points, point).sum(axis=1)
        assert (
            sorted(tree.search(point, Fraction(4, 5)))
            == np.flatnonzero(within_bound).tolist()
        )


@pytest.mark.parametrize(("width", "percent", "tile"), [(4, 85, 1000), (5, 80, 3)])
def test_components_and_links_match_brute_force(spark, width, percent, tile):
    rows = make_near_duplicate_rows()
    edges, expected = brute_force(rows, width, percent)
    join = JaccardJoin(
        make_documents_df(spark, rows), width, percent / 100, tile_documents=tile
    )
    assert collect_components(join.components()) == expected
    representative_ids = {row.representative_id for row in join.members().collect()}
    assert sorted(join.links().collect()) == sorted(
        (*pair, similarity)
        for pair, similarity in edges.items()
        if representative_ids.issuperset(pair)
    )


def test_similarity_threshold_is_inclusive(spark, large_data_plans):
    letters = list("abcdefghijklmnopqrst")
    rows = [
        (1, " ".join(letters)),
        (2, " ".join(letters[:17])),
        (3, " ".join(letters[4:])),
    ]
    duplicates = [(doc_id, rows[1][1]) for doc_id in range(10, 30)]
    result = collect_components(
        JaccardJoin(make_documents_df(spark, rows + duplicates), 1, 0.85).components()
    )
    assert result == {1: (20, 1), 2: (17, 1), 3: (16, 3)} | dict.fromkeys(
        range(10, 30), (17, 1)
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(make_documents_df(spark, [])).components().collect() == []


def test_query_on_sample_documents(spark, data_dir):
    _, expected = brute_force(sample_rows(data_dir), 4, 85)
    assert (
        collect_components(queries.near_copies(spark, f"{data_dir}/sf0.001"))
        == expected
    )
