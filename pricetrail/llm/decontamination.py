"""Removing passages of test items from training documents.

The items' words go into a suffix automaton, which is sent to the executors. Each document streams
through it once, without a shuffle, and the longest match ending at each word shows the passages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from pricetrail.llm.arrays import (
    ALPHANUMERIC,
    WordBatch,
    slice_batches,
    split_words,
    merge_intervals,
    to_utf8_buffer,
)
from pricetrail.llm.automaton import UNKNOWN, SuffixAutomaton
from pricetrail.llm.corpus import materialize, remove_byte_ranges

# A passage holds the words from first up to stop, and the bytes from first_byte up to stop_byte.
_PASSAGE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first", "stop", "first_byte", "stop_byte")]
)
_MATCHES_SCHEMA = (
    "struct<n_words: long, longest_match: int, item_ids: array<string>,"
    " passages: array<struct<first: int, stop: int, first_byte: int, stop_byte: int>>>"
)


class MatchLimits(NamedTuple):
    """How much of an item a document may match. A match that reaches either limit is removed."""

    words: int = 10
    """This many consecutive words of an item."""
    coverage: float = 1.0
    """Consecutive words that make up this share of an item."""


class _BenchmarkIndex(NamedTuple):
    vocabulary: pa.Array
    item_ids: list[str | None]
    automaton: SuffixAutomaton


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    automaton_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """For each row: ``doc_id``, ``n_words``, ``n_hit``, ``longest_match``, ``item_ids``, the
    ``passages`` found, ``clean_text`` without them, and the whole input row as ``document``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z in lower case. Null and empty texts have none. ``item_ids``
    are distinct sorted strings; an item with a null id is matched but not named. Each document row
    is judged by itself and in full, also if its id is null or repeated, and either table may be
    empty. Every ``automaton_bytes`` of benchmark text take one automaton and one pass.
    """
    if limits.words < 1 or not 0 < limits.coverage <= 1:
        raise ValueError(
            "limits need at least one word and a coverage above 0 and up to 1"
        )
    items = benchmark.filter("text != ''").select(col("item_id").cast("string"), "text")
    size = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    passes = math.ceil(size / automaton_bytes)

    nothing = lit(None).cast(_MATCHES_SCHEMA)
    rows = documents.select(struct("*").alias("document"), nothing.alias("found"))
    text = coalesce("document.text", lit(""))
    for number in range(passes):
        share = items.filter(pmod(xxhash64("item_id", "text"), lit(passes)) == number)
        index = _build_index(share.distinct().toArrow(), limits)
        rows = materialize(rows) if number else rows
        rows = rows.withColumn("found", _search_index(rows, index, text, col("found")))

    passages = col("found.passages")
    sizes = transform(passages, lambda passage: passage["stop"] - passage["first"])
    rest = remove_byte_ranges(
        text.cast("binary"), passages["first_byte"], passages["stop_byte"]
    )
    return rows.select(
        col("document.doc_id").cast("long").alias("doc_id"),
        "found.n_words",
        aggregate(sizes, lit(0).cast("long"), lambda total, size: total + size).alias(
            "n_hit"
        ),
        "found.longest_match",
        "found.item_ids",
        "found.passages",
        rest.cast("string").alias("clean_text"),
        "document",
    )


def _build_index(items: pa.Table, limits: MatchLimits) -> _BenchmarkIndex:
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    coded = pc.dictionary_encode(words.spelling)
    worded = np.flatnonzero(np.diff(words.bounds))
    numbers = coded.indices.to_numpy()
    sequences = [
        numbers[words.bounds[item] : words.bounds[item + 1]].tolist() for item in worded
    ]
    windows = [
        min(limits.words, math.ceil(limits.coverage * len(item))) for item in sequences
    ]
    item_ids = items["item_id"].take(worded).to_pylist()
    return _BenchmarkIndex(
        coded.dictionary, item_ids, SuffixAutomaton(sequences, windows)
    )


def _search_index(
    rows: DataFrame, index: _BenchmarkIndex, text: Column, earlier: Column
) -> Column:
    """The findings of earlier passes, with those of ``index`` added."""
    shared = rows.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))

    @arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = cloudpickle.loads(shared.value)
        for batch in slice_batches(
            pa.record_batch(list(pair), ["text", "earlier"]) for pair in batches
        ):
            yield _find_matches(own, batch["text"], batch["earlier"])

    # So marked, it runs once, and not again for a filter on its findings.
    return search.asNondeterministic()(text, earlier)


def _find_matches(
    index: _BenchmarkIndex, text: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    words = split_words(text, ALPHANUMERIC)
    numbers = (
        pc.index_in(words.spelling, index.vocabulary).fill_null(UNKNOWN).to_numpy()
    )
    # An unknown word before each text keeps matches from running on into it.
    states, matched = index.automaton.walk(
        np.insert(numbers, words.bounds[:-1], UNKNOWN)
    )
    openings = words.bounds[:-1] + np.arange(len(text))

    _, longest, item_ids, passages = earlier.flatten()
    longest = np.maximum(
        longest.fill_null(0).to_numpy(), np.maximum.reduceat(matched, openings)
    )
    item_ids = [set(known or ()) for known in item_ids.to_pylist()]
    spans = defaultdict(list)
    for row, known in enumerate(passages.to_pylist()):
        spans[row] += [(passage["first"], passage["stop"]) for passage in known or ()]

    windows_at = cache(index.automaton.windows_at)
    ends = np.flatnonzero(index.automaton.ends_window(states, matched))
    rows = np.searchsorted(openings, ends) - 1
    hits = np.column_stack((rows, ends - openings[rows], states[ends], matched[ends]))
    for row, stop, state, length in hits.tolist():
        windows = windows_at(state, length)
        spans[row].append((stop - max(windows)[0], stop))
        item_ids[row].update(index.item_ids[item] for _, item in windows)

    origins = to_utf8_buffer(text)[1]
    passages = [
        _spans_to_passages(spans[row], words, row, origins[row])
        for row in range(len(text))
    ]
    fields = {
        "n_words": pa.array(np.diff(words.bounds)),
        "longest_match": pa.array(longest),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _spans_to_passages(
    spans: list[tuple[int, int]], words: WordBatch, row: int, origin: int
) -> list[tuple]:
    if not spans:
        return []
    firsts, stops = merge_intervals(*np.array(spans).T)
    first_bytes = words.starts[words.bounds[row] + firsts] - origin
    stop_bytes = words.stops[words.bounds[row] + stops - 1] - origin
    return list(
        map(tuple, np.column_stack((firsts, stops, first_bytes, stop_bytes)).tolist())
    )
