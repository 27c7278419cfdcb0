"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good text and one on bad. Each text is compressed with both,
and the bytes saved by the good dictionary, per input byte, are calibrated into a probability.
Texts are compressed in short blocks because, on long inputs, the compressor ends up referencing the
text itself instead of the dictionary. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from pricetrail.llm.calibration import SigmoidCalibrator, fit_sigmoid
from pricetrail.llm.corpus import sample_labelled, select_texts

_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_CALIBRATION_MODULUS = 3


class QualityModel(NamedTuple):
    bad_dictionary: bytes
    good_dictionary: bytes
    calibration: SigmoidCalibrator = SigmoidCalibrator()

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of good quality) and ``saving`` per row.

        Rows are scored independently and without truncation, including those with null or duplicate
        ids. Null or empty text has a ``saving`` of 0. Empty input returns an empty DataFrame.
        """
        gains = select_texts(documents).select(
            "doc_id", self.saving(col("text")).alias("saving")
        )
        score = self.calibration.probability(col("saving"))
        return gains.select("doc_id", score.alias("score"), "saving")

    def saving(self, text: Column) -> Column:
        """Return the bytes saved by the good dictionary relative to the bad one, per input byte."""
        dictionaries = self.bad_dictionary, self.good_dictionary

        @arrow_udf("double")
        def saving(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bad_compressor, good_compressor = map(_create_compressor, dictionaries)
            for batch in batches:
                yield pa.array(
                    [
                        _compression_gain(text.as_py(), bad_compressor, good_compressor)
                        for text in batch
                    ],
                    pa.float64(),
                )

        return saving(text.cast("binary"))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_blocks: int = 10_000,
    dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Fit a quality model from ``labels`` (``doc_id`` and ``label``: 1 for good, 0 for bad).

    Uses up to ``max_rows`` labelled documents. One third is held out for calibration, and the rest
    supply up to ``max_blocks`` 1 KiB blocks per dictionary. Without labels, all scores are 0.5.
    """
    examples = sample_labelled(documents, labels, max_rows)
    is_calibration = pmod(xxhash64("text"), lit(_CALIBRATION_MODULUS)) == 0
    training_sets = (
        examples.filter(~is_calibration & (col("label") == label)) for label in (0, 1)
    )
    model = QualityModel(
        *(
            _train_dictionary(_sample_blocks(df, max_blocks), dictionary_bytes)
            for df in training_sets
        )
    )
    calibration_set = examples.filter(is_calibration).select(
        "label", model.saving(col("text")).alias("saving")
    )
    return model._replace(
        calibration=fit_sigmoid(calibration_set, col("saving"), col("label"))
    )


def _sample_blocks(examples: DataFrame, sample_size: int) -> list[bytes]:
    binary_texts = examples.filter("text != ''").select(
        col("text").cast("binary").alias("data")
    )
    starts = explode(sequence(lit(1), length("data"), lit(_BLOCK_BYTES)))
    blocks = binary_texts.select("data", starts.alias("start")).select(
        substring("data", col("start"), _BLOCK_BYTES).alias("block")
    )
    return [
        bytes(row.block) for row in blocks.orderBy(xxhash64("block")).take(sample_size)
    ]


def _train_dictionary(blocks: list[bytes], dictionary_bytes: int) -> bytes:
    """Concatenate the blocks if they all fit; otherwise train on their most frequent segments."""
    if sum(map(len, blocks)) <= max(dictionary_bytes, 8 * _BLOCK_BYTES):
        return b"".join(blocks)
    return zstandard.train_dictionary(
        dictionary_bytes, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _compression_gain(
    text: bytes,
    bad_compressor: zstandard.ZstdCompressor,
    good_compressor: zstandard.ZstdCompressor,
) -> float:
    blocks = (
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    )
    bytes_saved = sum(
        len(bad_compressor.compress(block)) - len(good_compressor.compress(block))
        for block in blocks
    )
    return bytes_saved / max(len(text), 1)
