"""Weighted lexicon of abusive words and stems, learned from labelled documents.

A term is either a stem (a prefix of four to six characters) or a whole word followed by a space.
Its strength measures the lift in toxicity over the base rate for documents that contain it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    greatest,
    lit,
    sqrt,
    when,
)

from pricetrail.llm.arrays import run_start_mask, segment_ids, slice_batches
from pricetrail.llm.corpus import materialize

FOLDS = 4
MIN_STRENGTH = 0.25

# Common English insults. They are seeded with a pseudocount, which labelled data can outweigh.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumb",
    "dumbass",
    "fuck",
    "fucking",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "shit",
    "stupid",
    "worthless",
)
_INSULT_PSEUDOCOUNT = 10

_STEM_LENGTHS = (4, 5, 6)
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#]+\pL|(\pL[._-]){2,}\pL"
# Map leetspeak digits and symbols back to letters, and strip separators between letters.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "._-")
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
]


class TokenBatch(NamedTuple):
    """Whitespace-tokenized texts. String operations run once per distinct token."""

    numbers: np.ndarray
    """Dictionary index of each token, in text order."""
    bounds: np.ndarray
    typed: pa.Array
    """Distinct tokens in their raw form."""
    plain: pa.Array
    """Distinct tokens, lowercased, trimmed of punctuation and deobfuscated."""
    disguised: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        tokens = pc.utf8_split_whitespace(texts)
        encoded = pc.dictionary_encode(tokens.flatten())
        trimmed = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _EDGE_PUNCTUATION)
        is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
        deobfuscated = [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in trimmed.filter(is_obfuscated).to_pylist()
        ]
        normalized = pc.replace_with_mask(
            trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
        )
        token_ids = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        return cls(token_ids, offsets, encoded.dictionary, normalized, is_obfuscated)

    def terms(self) -> list[pa.Array]:
        """Return the whole-word term and the stems of each distinct token."""
        words = pc.binary_join_element_wise(self.plain.cast(pa.string()), "", " ")
        return [
            words,
            *(pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS),
        ]


class Lexicon(NamedTuple):
    terms: pa.Array
    strengths: np.ndarray
    """One row per term. Column ``f`` holds out fold ``f``; the last column uses all folds."""

    def strengths_of(self, tokens: TokenBatch) -> np.ndarray:
        """Return the column-wise maximum strength over the terms of each distinct token."""
        strength_matrix = np.vstack((self.strengths, np.zeros(FOLDS + 1)))
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(-1) for terms in tokens.terms()
        )
        return np.maximum.reduce(
            [strength_matrix[indices.to_numpy()] for indices in term_indices]
        )


def learn_lexicon(
    examples: DataFrame, base_rate: float, insults: Sequence[str], max_terms: int
) -> Lexicon:
    """Learn the ``max_terms`` strongest terms from ``examples`` (``text``, ``label``, ``fold``)."""
    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    seed_terms = lit([f"{word} " for word in insults]).cast("array<string>")
    term_counts = (
        examples.mapInArrow(_count_terms, schema)
        .unionByName(examples.sparkSession.tvf.explode(seed_terms).toDF("term"), True)
        .groupBy("term")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS))
    )
    pseudocount = (
        array_contains(seed_terms, col("term")).cast("int") * _INSULT_PSEUDOCOUNT
    )

    def compute_strength(held_out_fold: int) -> Column:
        folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        toxic_count = sum((col(f"toxic_{fold}") for fold in folds), pseudocount)
        lower_bound = _wilson_lower_bound(
            toxic_count, sum((col(f"clean_{fold}") for fold in folds), toxic_count)
        )
        lift = (lower_bound - base_rate) / max(1 - base_rate, 1e-9)
        return when(lift >= MIN_STRENGTH, lift).otherwise(0.0)

    strengths = array(*map(compute_strength, range(FOLDS + 1)))
    # Prune early: most terms occur in at most one toxic document, too few to reach MIN_STRENGTH.
    has_min_support = (
        sum((col(f"toxic_{fold}") for fold in range(FOLDS)), pseudocount) > 1
    )
    top_terms = (
        materialize(term_counts.filter(has_min_support))
        .select("term", strengths.alias("strengths"))
        .filter(array_max("strengths") > 0)
        .orderBy(array_max("strengths").desc(), "term")
        .take(max_terms)
    )
    strength_matrix = np.array([row.strengths for row in top_terms]).reshape(
        -1, FOLDS + 1
    )
    return Lexicon(
        pa.array([row.term for row in top_terms], pa.string()), strength_matrix
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval with z = 2."""
    spread = sqrt(successes * (trials - successes) / greatest(trials, lit(1)) + 1)
    return (successes + 2 - 2 * spread) / (trials + 4)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the per-batch document frequency of each term, by fold and label."""
    for batch in slice_batches(batches):
        tokens = TokenBatch.of(batch["text"])
        encoded = pc.dictionary_encode(pa.concat_arrays(tokens.terms()))
        token_terms = (
            encoded.indices.to_numpy()
            .astype(np.int64)
            .reshape(len(_STEM_LENGTHS) + 1, -1)
        )
        term_row_keys = np.sort(
            token_terms[:, tokens.numbers] * len(batch) + segment_ids(tokens.bounds),
            axis=None,
        )
        term_ids, rows = np.divmod(
            term_row_keys[run_start_mask(term_row_keys)], len(batch)
        )
        column_ids = batch["fold"].to_numpy() * 2 + batch["label"].to_numpy()
        num_terms = len(encoded.dictionary)
        counts = np.bincount(
            column_ids[rows] * num_terms + term_ids,
            minlength=len(_COUNT_COLUMNS) * num_terms,
        )
        columns = [encoded.dictionary, *counts.reshape(len(_COUNT_COLUMNS), num_terms)]
        yield pa.record_batch(columns, ["term", *_COUNT_COLUMNS])
