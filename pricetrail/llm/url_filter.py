"""URL filtering with allow/block rules and a character-level language model fallback.

URLs labelled by the rules train two variable-order Markov models, one per verdict. Unmatched URLs
are classified by their per-character log-likelihood ratio, calibrated on held-out labelled URLs.
Counting, smoothing and scoring all run as DataFrame operations over the full set of URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline_outer,
    left,
    length,
    lit,
    log,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from pricetrail.llm.calibration import fit_sigmoid
from pricetrail.llm.corpus import text_digest, materialize
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.sizing import is_broadcastable

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_CALIBRATION_MODULUS = 5
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# Contexts below this count back off to a shorter context, which makes the model variable-order.
_MIN_CONTEXT_COUNT = 2


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` per row.

    The longest matching rule applies, with ties broken by rule order. An unmatched URL is blocked
    if its block probability, modelled with contexts of up to ``order`` characters, exceeds
    ``threshold``. Null URLs are treated as empty, and URLs without ``://`` get an empty host and
    path. URLs are deduplicated for training and scored without truncation. Rows with null or
    duplicate ids are processed normally. If no rule matches any URL, all are allowed. Empty input
    produces empty output.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"a rule's verdict is one of {VERDICTS}")
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        text_digest(url).alias("key"),
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    rule_matches = materialize(
        parsed.select("*", inline_outer(array(_match_longest_rule(rules))))
    )

    is_held_out = pmod(xxhash64("key"), lit(_CALIBRATION_MODULUS)) == 0
    ngrams = (
        rule_matches.select("key", "url", "ruling")
        .distinct()
        .select("key", "ruling", explode(_char_ngrams(col("url"), order)).alias("gram"))
    )
    log_ratios = materialize(
        _log_likelihood_ratios(ngrams, when(~is_held_out, col("ruling")), order)
    )
    scores = materialize(
        lookup_join(ngrams, log_ratios, ["gram"], small=is_broadcastable(log_ratios))
        .groupBy("key", "ruling")
        .agg(avg("log_ratio").cast("double").alias("log_ratio"))
    )
    block_label = (col("ruling") == BLOCK).cast("int")
    calibration_set = scores.filter(is_held_out & col("ruling").isNotNull())
    probability = fit_sigmoid(
        calibration_set, col("log_ratio"), block_label
    ).probability(col("log_ratio"))
    prediction = when(probability > threshold, BLOCK).otherwise(ALLOW)
    return lookup_join(rule_matches, scores.drop("ruling"), ["key"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("ruling", prediction).alias("verdict"),
        probability.alias("block_probability"),
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    dotted_host = concat(lit("."), "host")
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("ruling")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, ruling: string>")
    )


def _char_ngrams(url: Column, order: int) -> Column:
    """Extract character n-grams of length ``order + 1``, padded with start and end markers."""
    padded = concat(lit("\x02" * order), url, lit("\x03"))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _log_likelihood_ratios(
    ngrams: DataFrame, training_label: Column, order: int
) -> DataFrame:
    """Compute the block/allow log-likelihood ratio of each distinct n-gram's last character.

    ``training_label`` selects the model that a row trains; null excludes the row from training.
    """
    counts = ngrams.groupBy("gram").agg(
        *(count_if(training_label == v).alias(v) for v in VERDICTS)
    )
    suffixes = array(*(right("gram", lit(size + 1)) for size in range(order + 1)))
    suffixes = materialize(
        counts.select("*", posexplode(suffixes).alias("order", "ending"))
    )

    context = left("ending", length("ending") - 1).alias("context")
    suffix_counts = suffixes.groupBy(context, "ending").agg(
        *(F.sum(v).alias(v) for v in VERDICTS)
    )
    # Each context has one row per distinct next character, so group size is bounded.
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(v).alias(f"{v}_total") for v in VERDICTS),
        *(count_if(col(v) > 0).alias(f"{v}_kinds") for v in VERDICTS),
    )
    statistics = materialize(
        suffix_counts.join(context_counts, "context").drop("context")
    )
    level = struct("order", *statistics.drop("ending").columns)
    levels = (
        lookup_join(
            suffixes.drop(*VERDICTS),
            statistics,
            ["ending"],
            small=is_broadcastable(statistics),
        )
        .groupBy("gram")
        .agg(sort_array(collect_list(level)).alias("levels"))
    )
    # Cast to decimal so that scores do not depend on summation order.
    log_ratio = log(
        _witten_bell_probability(BLOCK) / _witten_bell_probability(ALLOW)
    ).cast("decimal(12, 8)")
    return levels.select("gram", log_ratio.alias("log_ratio"))


def _witten_bell_probability(verdict: str) -> Column:
    """Apply Witten-Bell interpolation over ``levels``, from the empty context to the longest."""

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        total = level[f"{verdict}_total"]
        n_distinct = level[f"{verdict}_kinds"]
        interpolated = (level[verdict] + n_distinct * lower_order_prob) / (
            total + n_distinct
        )
        return when(total >= _MIN_CONTEXT_COUNT, interpolated).otherwise(
            lower_order_prob
        )

    return aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)
