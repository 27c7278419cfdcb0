"""Toxicity: gradient-boosted trees over a few dense features, with isotonic calibration.

The trees learn from features made with lexicons that never saw the document in question, so they
trust the lexicon no more than it deserves on new text. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from pricetrail.llm.arrays import to_list_array, segment_ids, slice_batches
from pricetrail.llm.corpus import sample_labelled, materialize
from pricetrail.llm.lexicon import (
    FOLDS,
    INSULTS,
    MIN_STRENGTH,
    Lexicon,
    TokenBatch,
    learn_lexicon,
)
from pricetrail.schemas import DOUBLE, INT, columns
from pricetrail.sources.literal import literal_dataframe

_STRENGTH_TIERS = {"weak": MIN_STRENGTH, "medium": 0.5, "strong": 0.8}
FEATURES = (
    "strongest_term",
    *(
        f"{tier}_{measure}"
        for tier in _STRENGTH_TIERS
        for measure in ("terms", "density")
    ),
    "second_person_proximity",
    "second_person_rate",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# Second-person pronouns of English, French, German and Spanish.
_SECOND_PERSON_PRONOUNS = (
    "you",
    "your",
    "you're",
    "yours",
    "yourself",
    "u",
    "ur",
    "tu",
    "toi",
    "vous",
    "votre",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)
_ROWS_PER_TRAINING_TASK = 20_000


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """``doc_id``, ``score``, the :data:`FEATURES` and the whole input row as ``document``.

        The score is the probability of being toxic. Each row is scored by itself and in full,
        however long, also if its id is null or repeated. All features of a null or empty text are
        0. No rows give no rows.
        """
        text = make_valid_utf8(coalesce("text", lit("")))
        features = _features(self.lexicon, text, lit(FOLDS))
        rows = documents.select(
            struct("*").alias("document"), features.alias("features")
        )
        if self.trees:
            rows = self.calibration.transform(_with_raw_score(self.trees, rows))
        else:
            rows = rows.withColumn(
                "score", col("features")[FEATURES.index("strongest_term")]
            )
        doc_id = col("document.doc_id").cast("long").alias("doc_id")
        return rows.select(doc_id, "score", "features", "document")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 20_000,
    insults: Sequence[str] = INSULTS,
) -> ToxicityModel:
    """Learn from at most ``max_rows`` of ``labels`` (``doc_id``, and ``label`` 1 for toxic).

    Three quarters train the trees and one calibrates them. If the labels lack either class there
    are no trees, and the score is the strength of the strongest term.
    """
    fold = pmod(xxhash64("text"), lit(FOLDS))
    examples = sample_labelled(documents, labels, max_rows).select(
        make_valid_utf8("text").alias("text"), "label", fold.alias("fold")
    )
    trains = col("fold") > 0
    count, base_rate, classes = examples.agg(
        F.count("*"), avg("label"), collect_set(when(trains, col("label")))
    ).first()
    lexicon = learn_lexicon(examples, base_rate or 0.0, insults, max_terms)
    if len(classes) < 2:
        return ToxicityModel(lexicon)

    features = _features(lexicon, col("text"), col("fold"))
    rows = materialize(examples.select("label", "fold", features.alias("features")))
    training = (
        rows.filter(trains)
        .coalesce(1 + count // _ROWS_PER_TRAINING_TASK)
        .sortWithinPartitions("features", "label")
        .withColumn("vector", array_to_vector("features"))
    )
    trees = GBTClassifier(
        featuresCol="vector",
        maxIter=12,
        maxDepth=3,
        stepSize=0.3,
        minInstancesPerNode=3,
        seed=0,
    ).fit(training)
    # The two ends keep the curve defined beyond the votes that were seen.
    ends = literal_dataframe(
        rows.sparkSession, columns(vote=DOUBLE, label=INT), [(0.0, 0), (1.0, 1)]
    )
    votes = (
        _with_raw_score(trees, rows.filter(~trains)).select("vote", "label").union(ends)
    )
    calibration = IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
        votes
    )
    return ToxicityModel(lexicon, trees, calibration)


def _with_raw_score(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    voted = trees.transform(rows.withColumn("vector", array_to_vector("features")))
    return voted.withColumn("vote", vector_to_array("probability")[1])


def _features(lexicon: Lexicon, text: Column, fold: Column) -> Column:
    @arrow_udf("array<double>")
    def features(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch(list(pair), ["text", "fold"]) for pair in batches
        ):
            table = build_feature_matrix(
                lexicon, batch["text"], batch["fold"].to_numpy()
            )
            yield to_list_array(
                table.ravel(), np.arange(len(batch) + 1) * len(FEATURES)
            )

    # So marked, it is computed once, and not again for a filter on the score.
    return features.asNondeterministic()(text, fold)


def build_feature_matrix(
    lexicon: Lexicon, texts: pa.Array, folds: np.ndarray
) -> np.ndarray:
    """One row of :data:`FEATURES` for each text, from the lexicon learnt without its fold."""
    tokens = TokenBatch.of(texts)
    rows = segment_ids(tokens.bounds)
    sizes = np.maximum(np.diff(tokens.bounds), 1)

    def each_token(of_distinct: pa.Array) -> np.ndarray:
        return of_distinct.to_numpy(zero_copy_only=False)[tokens.numbers]

    def rate(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / sizes

    strengths = lexicon.strengths_of(tokens)[tokens.numbers, folds[rows]]
    hits = np.flatnonzero(strengths)

    def greatest(of_hits: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, rows[hits], of_hits)
        return result

    table = [greatest(strengths[hits])]
    for least in _STRENGTH_TIERS.values():
        terms = np.bincount(rows[hits], strengths[hits] >= least, len(texts))
        table += [terms, terms / sizes]

    addresses = each_token(pc.is_in(tokens.plain, pa.array(_SECOND_PERSON_PRONOUNS)))
    typed_length = pc.utf8_length(tokens.typed)
    table += [
        greatest(
            strengths[hits]
            / _nearest_target_distances(hits, np.flatnonzero(addresses), rows)
        ),
        rate(addresses),
        rate(
            each_token(
                pc.and_(pc.utf8_is_upper(tokens.typed), pc.greater(typed_length, 1))
            )
        ),
        rate(each_token(pc.subtract(typed_length, pc.utf8_length(tokens.plain)))),
        rate(each_token(pc.count_substring(tokens.typed, "!"))),
        rate(each_token(tokens.disguised)),
    ]
    return np.column_stack(table)


def _nearest_target_distances(
    places: np.ndarray, targets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Tokens from each place to the nearest target in the same text: at least 1, or infinite."""
    distances = np.full(len(places), np.inf)
    for side in (-1, 0) if len(targets) else ():
        nearest = targets.take(np.searchsorted(targets, places) + side, mode="clip")
        apart = np.where(
            rows[nearest] == rows[places], np.abs(nearest - places), np.inf
        )
        distances = np.minimum(distances, apart)
    return np.maximum(distances, 1)
