"""Detect license notices with a paragraph classifier.

A multinomial logistic regression over sparse word unigrams and bigrams assigns each paragraph to a
license family or an unknown class. It is trained on noisy templates mixed with corpus paragraphs.
Its margin over the unknown class is calibrated, and a prediction is confirmed only if the paragraph
also contains most of a template from that family. Scanning is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    lit,
    posexplode,
    sign,
    split,
    transform,
    xxhash64,
)

from pricetrail.llm import arrays
from pricetrail.llm.calibration import SigmoidCalibrator, fit_sigmoid
from pricetrail.llm.corpus import sample_by_hash, select_texts
from pricetrail.llm.license_templates import LEAD_INS, standard_templates

UNKNOWN = "unknown"

_NOTICES_SCHEMA = "array<struct<paragraph: int, family: string, probability: double, similarity: double>>"
_NOTICE_TYPE = pa.struct(
    {
        "paragraph": "int32",
        "family": "string",
        "probability": "double",
        "similarity": "double",
    }
)
_EXAMPLES_PER_FAMILY = 240
_WORD_NOISE_RATE = 0.05
_CALIBRATION_MODULUS = 5


class NGramVocabulary:
    """Maps template unigrams and bigrams to feature ids. Out-of-vocabulary n-grams are ignored."""

    def __init__(self, templates: pa.Array) -> None:
        self._words = pc.unique(
            arrays.split_words(templates, arrays.ALPHANUMERIC).spelling
        )
        self._pairs = np.unique(self._occurrences(templates)[1][1])
        self.count = len(self._words) + len(self._pairs)

    def of(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature ids of each paragraph as a flat array and its offsets."""
        (word_rows, word_ids), (bigram_rows, bigrams) = self._occurrences(paragraphs)
        in_vocab = np.isin(bigrams, self._pairs)
        bigram_features = len(self._words) + np.searchsorted(
            self._pairs, bigrams[in_vocab]
        )
        keys = (
            word_rows * self.count + word_ids,
            bigram_rows[in_vocab] * self.count + bigram_features,
        )
        keys = np.sort(np.concatenate(keys))
        rows, features = np.divmod(keys[arrays.run_start_mask(keys)], self.count)
        return features, np.searchsorted(rows, np.arange(len(paragraphs) + 1))

    def sets_of(self, paragraphs: Sequence[str]) -> list[np.ndarray]:
        features, offsets = self.of(pa.array(paragraphs, pa.string()))
        return np.split(features, offsets[:-1])[1:]

    def _occurrences(
        self, paragraphs: pa.Array
    ) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Return paragraph indices and ids for in-vocabulary words and the bigrams they form."""
        words = arrays.split_words(paragraphs, arrays.ALPHANUMERIC)
        word_ids = pc.index_in(words.spelling, self._words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        rows = arrays.segment_ids(words.bounds)[positions]
        word_ids = word_ids[positions].astype(np.int64)
        is_adjacent = (np.diff(positions) == 1) & (np.diff(rows) == 0)
        bigrams = word_ids[:-1] * len(self._words) + word_ids[1:]
        return (rows, word_ids), (rows[1:][is_adjacent], bigrams[is_adjacent])


class Templates:
    """Feature sets of each family's templates, used to score paragraph similarity."""

    def __init__(self, templates_by_family: Mapping[str, Sequence[str]]) -> None:
        self.families = list(templates_by_family)
        all_templates = [
            text for texts in templates_by_family.values() for text in texts
        ]
        self.ngrams = NGramVocabulary(pa.array(all_templates))
        self._features, self._bounds = self.ngrams.of(pa.array(all_templates))
        self._firsts = arrays.sizes_to_offsets(
            [len(texts) for texts in templates_by_family.values()]
        )[:-1]

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Return, per family, the highest fraction of a template's n-grams in ``features``."""
        present = np.bincount(features, minlength=self.ngrams.count)[self._features]
        containment = np.add.reduceat(present, self._bounds[:-1]) / np.diff(
            self._bounds
        )
        return np.maximum.reduceat(containment, self._firsts)


class LicenseModel(NamedTuple):
    templates: Templates
    weights: np.ndarray
    """Contribution of each feature (row) to a family's (column) margin over the unknown class."""
    intercepts: np.ndarray
    calibration: SigmoidCalibrator
    separator: str
    least_similarity: float

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``license``, ``probability``, ``families`` and ``notices`` per row.

        ``notices`` lists all paragraphs with a license probability of at least 0.5, and
        ``families`` lists the families confirmed by template similarity. ``license`` is the most
        probable confirmed family, with ties going to the name that sorts last. If none is
        confirmed, as for null or empty text, it is "unknown" with a null probability.

        Rows are scanned independently and without truncation, including those with null or
        duplicate ids. Empty input returns an empty DataFrame.
        """

        @arrow_udf(_NOTICES_SCHEMA)
        def detect_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in arrays.slice_batches(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                yield self._notices(batch["text"])

        confirmed = F.filter(
            "notices", lambda n: n["similarity"] >= self.least_similarity
        )
        best_match = array_max(
            transform(confirmed, lambda n: n.dropFields("paragraph"))
        )
        scanned = select_texts(documents).select(
            "doc_id", detect_notices("text").alias("notices")
        )
        return scanned.select(
            "doc_id",
            coalesce(best_match["family"], lit(UNKNOWN)).alias("license"),
            best_match["probability"].alias("probability"),
            array_sort(array_distinct(confirmed["family"])).alias("families"),
            "notices",
        )

    def _notices(self, texts: pa.Array) -> pa.Array:
        paragraphs = pc.split_pattern(texts, self.separator)
        features, offsets = self.templates.ngrams.of(paragraphs.flatten())
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        margins = (
            np.add.reduceat(self.weights[features], offsets[nonempty_indices])
            + self.intercepts
        )
        probabilities = self.calibration.probabilities(margins.max(axis=1))

        notices = [[] for _ in range(len(texts))]
        doc_offsets = paragraphs.offsets.to_numpy()
        for i in np.flatnonzero(probabilities >= 0.5):
            paragraph_idx = nonempty_indices[i]
            family_idx = margins[i].argmax()
            paragraph_features = features[
                offsets[paragraph_idx] : offsets[paragraph_idx + 1]
            ]
            row = np.searchsorted(doc_offsets, paragraph_idx, "right") - 1
            family = self.templates.families[family_idx]
            similarities = self.templates.similarities(paragraph_features)
            paragraph_no = int(paragraph_idx - doc_offsets[row])
            notices[row].append(
                (paragraph_no, family, probabilities[i], similarities[family_idx])
            )
        return pa.array(notices, pa.list_(_NOTICE_TYPE))


def fit_licenses(
    documents: DataFrame,
    templates_by_family: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = 3000,
    separator: str = "\n",
    min_similarity: float = 0.8,
) -> LicenseModel:
    """Fit a license classifier on ``templates_by_family`` (default: the standard templates).

    Up to ``max_paragraphs`` paragraphs from ``documents``, which may be empty, serve as negative
    examples. Paragraphs similar to a template are excluded because they are probably notices.
    """
    templates_by_family = templates_by_family or standard_templates()
    templates = Templates(templates_by_family)
    background = [
        features
        for features in _sample_paragraphs(
            documents, templates.ngrams, separator, max_paragraphs
        )
        if templates.similarities(features).max() < min_similarity
    ]
    examples = documents.sparkSession.createDataFrame(
        _build_training_examples(templates, templates_by_family, background)
    )
    vocabulary = list(map(str, range(templates.ngrams.count)))
    examples = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features"
    ).transform(
        examples.withColumn("ngrams", col("ngrams").cast("array<string>")).coalesce(1)
    )
    classifier = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(examples.filter("not calibrates"))

    logits = vector_to_array("rawPrediction")
    margin = array_max(F.slice(logits, 2, len(templates_by_family))) - logits[0]
    calibration_set = classifier.transform(examples.filter("calibrates"))
    calibrator = fit_sigmoid(calibration_set, margin, sign("label"))
    weights = classifier.coefficientMatrix.toArray()
    intercepts = classifier.interceptVector.toArray()
    margin_params = (weights[1:] - weights[0]).T.copy(), intercepts[1:] - intercepts[0]
    return LicenseModel(
        templates, *margin_params, calibrator, separator, min_similarity
    )


def _sample_paragraphs(
    documents: DataFrame, vocabulary: NGramVocabulary, separator: str, sample_size: int
) -> list[np.ndarray]:
    """Return the features of a deterministic sample of up to ``sample_size`` paragraphs."""

    @arrow_udf("array<long>")
    def extract_features(paragraphs: pa.Array) -> pa.Array:
        return arrays.to_list_array(*vocabulary.of(paragraphs))

    exploded = posexplode(split("text", rf"\Q{separator}\E")).alias(
        "number", "paragraph"
    )
    sample = (
        sample_by_hash(select_texts(documents), sample_size)
        .select("doc_id", exploded)
        .orderBy(xxhash64("doc_id", "number"), "paragraph")
        .limit(sample_size)
    )
    feature_sets = sorted(
        row[0] for row in sample.select(extract_features("paragraph")).collect()
    )
    return [np.array(features, np.int64) for features in feature_sets]


def _build_training_examples(
    templates: Templates,
    templates_by_family: Mapping[str, Sequence[str]],
    background: list[np.ndarray],
) -> pa.Table:
    """Build labelled examples. Label 0 (unknown) covers background text and standalone lead-ins."""
    rng = np.random.default_rng(0)
    background = [np.empty(0, np.int64), *background]
    examples = [(0, features) for features in background]
    for label, texts in enumerate([LEAD_INS, *templates_by_family.values()]):
        noisy_texts = [
            " ".join(
                word if rng.random() > _WORD_NOISE_RATE else "…"
                for word in text.split()
            )
            for text in np.resize(texts, max(_EXAMPLES_PER_FAMILY, len(texts)))
        ]
        for features in templates.ngrams.sets_of(noisy_texts):
            context_features = background[
                rng.integers(len(background)) * rng.integers(2)
            ]
            examples.append((label, np.union1d(features, context_features)))
    labels, ngrams = zip(*examples, strict=True)
    is_calibration = rng.integers(_CALIBRATION_MODULUS, size=len(labels)) == 0
    return pa.table({"label": labels, "ngrams": ngrams, "calibrates": is_calibration})
