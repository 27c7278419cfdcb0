import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from pricetrail.llm import url_filter
from pricetrail.llm.queries import URL_RULES
from pricetrail.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from tests.llm.corpora import get_executed_plan, make_rng, words
from tests.support import assert_same_rows


def make_pages_df(spark, rows):
    # All URLs are synthetic.
    conflicting_cols = dict.fromkeys(
        ("host", "path", "rule", "verdict", "key", "gram"), lit("extra")
    )
    return spark.createDataFrame(rows, "page_id long, url string").withColumns(
        conflicting_cols
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "é🙂" * 20_000
    cases = [
        (
            "https://WWW.Example.COM/en/a?b=/c#d",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?next=http://a.net/es/", "example.com", "", None),
        ("ftp://net/fr/\n1#top", "net", "/fr/\n1", "net/fr/"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None),
        (f"http://a.com{long_path}", "a.com", long_path, "com/"),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    result = filter_urls(
        make_pages_df(spark, [(i, case[0]) for i, case in indexed_cases]), URL_RULES
    )
    rows = result.collect()
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    assert_same_rows(
        [row[:4] for row in rows], [(i, *case[1:]) for i, case in indexed_cases]
    )
    assert all(row.verdict == verdicts[row.rule] for row in rows if row.rule)
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 < row.block_probability < 1 for row in rows
    )
    assert "Python" not in get_executed_plan(result)


def test_classifies_unmatched_urls_by_similarity_to_matched_urls(
    spark, large_data_plans
):
    rng = make_rng()

    def make_url(is_spam, tld):
        name = (
            f"casino{rng.randint(10, 99)}-bonus" if is_spam else "-".join(words(rng, 3))
        )
        return f"https://{name}.{tld}/{'win' if is_spam else 'articles'}/{rng.randint(1, 999)}"

    rows = [(i, make_url(i % 2, "zz" if i % 2 else "aa")) for i in range(300)]
    rows += [(i, make_url(i % 2, "test")) for i in range(300, 400)]
    result = filter_urls(
        make_pages_df(spark, rows), [Rule(ALLOW, "aa"), Rule(BLOCK, "zz")]
    )
    unmatched_verdicts = {
        row.page_id: row.verdict for row in result.filter("rule IS NULL").collect()
    }
    assert unmatched_verdicts == {i: BLOCK if i % 2 else ALLOW for i in range(300, 400)}


def test_smoothing_matches_reference_witten_bell(spark):
    rng = make_rng()
    rows = [
        ("".join(rng.choices("aab🙂", k=3)), model)
        for model in [ALLOW, BLOCK, None] * 20
    ]
    next_char_counts = defaultdict(Counter)
    for ngram, model in rows:
        for start in range(3):
            next_char_counts[model, ngram[start:2]][ngram[2]] += 1

    def probability(model, ngram):
        result = 1 / 256
        for counts in (next_char_counts[model, ngram[start:2]] for start in (2, 1, 0)):
            if counts.total() >= 2:
                result = (counts[ngram[2]] + len(counts) * result) / (
                    counts.total() + len(counts)
                )
        return result

    ngrams_df = spark.createDataFrame(rows, "gram string, model string")
    expected = {
        g: math.log(probability(BLOCK, g) / probability(ALLOW, g)) for g, _ in rows
    }
    ratios = url_filter._log_likelihood_ratios(ngrams_df, col("model"), 2).collect()
    assert {ngram: float(ratio) for ngram, ratio in ratios} == pytest.approx(
        expected, abs=1e-7
    )


def test_allows_urls_without_rules_and_handles_empty_input(spark):
    assert (
        filter_urls(make_pages_df(spark, [(1, "http://a.test/")]), []).first().verdict
        == ALLOW
    )
    assert filter_urls(make_pages_df(spark, []), URL_RULES).collect() == []
