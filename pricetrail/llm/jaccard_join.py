"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplication: documents with identical shingle sets are represented by the lowest id.
2. Prefix filtering: similar sets must share one of their rarest shingles. Documents that share such
   a shingle are assigned to a block keyed by their lowest id, so a group of near-duplicates
   produces a few blocks rather than one per shingle.
3. Candidate generation: blocks are split into tiles of bounded weight. Each cell (one tile or a
   pair of tiles) receives only count vectors, and an R-tree over them finds candidate clusters.
4. Verification: text is joined only to those clusters, and candidate pairs are checked against the
   full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pricetrail.llm import arrays
from pricetrail.llm.corpus import deduplicate_by_id, materialize, select_texts
from pricetrail.llm.count_tree import find_candidate_pairs, count_vector
from pricetrail.llm.shingles import (
    build_frequency_sketch,
    select_rarest_shingles,
    build_shingle_sets,
)
from pricetrail.operators.components import with_connected_component
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.sizing import get_shuffle_partitions

# For tile sizing, each document counts as one unit plus one per this many shingles.
_SHINGLES_PER_UNIT = 2000
_ROWS_PER_BATCH = 10_000
_PROFILE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, counts array<int>, prefix array<long>"


class _DocumentGroup(NamedTuple):
    """The documents in one cell or cluster."""

    doc_ids: np.ndarray
    labels: np.ndarray
    """Component labels. Documents sharing a label are already connected and need no comparison."""
    sizes: np.ndarray
    values: tuple[np.ndarray, ...]

    def connect(self, idx: int, neighbours: np.ndarray) -> None:
        self.labels[np.isin(self.labels, self.labels[neighbours])] = self.labels[idx]

    def apart_from(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[self.labels[candidates] != self.labels[idx]]


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each shingle has ``shingle_words`` words; a shorter text forms a single shingle. Null or blank
    text has an empty set and never matches. Full texts are compared using 64-bit shingle hashes.
    Null and duplicate ids are handled by :func:`deduplicate_by_id`, and empty input produces empty
    output. ``tile_documents`` limits the work per task and does not affect results.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_documents: int = 1000,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "need at least one word per shingle and a threshold in (0, 1]"
            )
        self._documents = deduplicate_by_id(select_texts(documents))
        self._width = shingle_words
        self._tile_weight = tile_documents
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)

        self._profiles = materialize(self._profile())
        duplicate_groups = materialize(
            self._profiles.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("least"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        self._members = materialize(
            lookup_join(
                self._profiles, duplicate_groups, ["fingerprint"], "left"
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("least", "doc_id").alias("representative_id"),
            )
        )
        self._blocks = materialize(self._block())

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative_id`` (lowest id with that set)."""
        return self._members

    def links(self) -> DataFrame:
        """Return all links between representatives as ``doc_id``, ``other_id`` and ``similarity``.

        ``doc_id`` is always less than ``other_id``. A group of near-duplicates produces one link
        per pair, whereas :meth:`components` needs only a few of them.
        """
        entries = self._blocks.withColumn("label", col("doc_id"))
        cells = self._tile_pairs(
            entries.withColumn("in_core", col("doc_id") == col("block"))
        )
        return self._verify(self._clusters(cells), every_link=True).distinct()

    def components(self) -> DataFrame:
        """Return :meth:`members` with ``component_id``, the lowest id in the connected component.

        Each tile is first searched independently, along with its block's lowest-id document. This
        connects any number of near-duplicates in linear time. Tiles are then paired only to compare
        documents outside the largest component of their block.
        """
        tile_counts = self._blocks.groupBy("block").agg(
            self._tile_count(lit(True)).alias("tiles")
        )
        entries = lookup_join(self._blocks, tile_counts, ["block"])
        assigned_tile = array(pmod(xxhash64("doc_id"), "tiles"))
        all_tiles = sequence(lit(0), col("tiles") - 1)
        cell = explode(
            when(col("doc_id") == col("block"), all_tiles).otherwise(assigned_tile)
        )
        cells = entries.withColumn("cell", cell).withColumn("label", col("doc_id"))
        links = self._spanning_links(self._clusters(cells))
        components = materialize(
            with_connected_component(
                self._representatives("doc_id"), "doc_id", links, "label"
            )
        )

        entries = materialize(entries.filter("tiles > 1").join(components, "doc_id"))
        component_sizes = entries.groupBy("block", "label").count()
        largest_component = max_by("label", struct("count", "label")).alias("core")
        unresolved_blocks = (
            component_sizes.groupBy("block")
            .agg(largest_component, count("*").alias("parts"))
            .filter("parts > 1")
        )
        if not unresolved_blocks.isEmpty():
            entries = lookup_join(entries, unresolved_blocks, ["block"])
            cells = self._tile_pairs(
                entries.withColumn("in_core", col("label") == col("core"))
            )
            if not (clusters := self._clusters(cells)).isEmpty():
                links = self._spanning_links(clusters).union(components)
                components = with_connected_component(
                    components.drop("label"), "doc_id", links, "label"
                )
        components = components.toDF("representative_id", "component_id")
        joined = lookup_join(self._members, components, ["representative_id"])
        return joined.select(*self._members.columns, "component_id")

    def _representatives(self, *columns: str) -> DataFrame:
        return self._members.filter("doc_id = representative_id").select(*columns)

    def _profile(self) -> DataFrame:
        """Compute each set's size, 128-bit fingerprint, count vector and blocking prefix."""
        shingle_words = self._width
        threshold = self._threshold
        sc = self._documents.sparkSession.sparkContext
        sketch = sc.broadcast(build_frequency_sketch(self._documents, shingle_words))

        def build_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_batches(batches):
                sets = build_shingle_sets(batch["text"], shingle_words)
                max_unmatched = (
                    len(shingles) - math.ceil(threshold * len(shingles))
                    for shingles in sets
                )
                prefixes = map(
                    lambda shingles, n: select_rarest_shingles(
                        shingles, sketch.value, n + 1
                    ),
                    sets,
                    max_unmatched,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": list(map(len, sets)),
                        "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
                        "counts": list(map(count_vector, sets)),
                        "prefix": [prefix.view(np.int64) for prefix in prefixes],
                    }
                )

        return self._documents.mapInArrow(build_profiles, _PROFILE_SCHEMA)

    def _block(self) -> DataFrame:
        """Return ``block``, ``doc_id`` and ``n_shingles``. Any two similar sets share a block."""
        duplicates = self._members.filter("doc_id != representative_id").select(
            "doc_id"
        )
        prefixes = self._profiles.join(
            duplicates.hint("shuffle_hash"), "doc_id", "left_anti"
        )
        postings = prefixes.select("doc_id", explode("prefix").alias("shingle"))
        block_keys = (
            postings.groupBy("shingle")
            .agg(F.min("doc_id").alias("block"), count("*").alias("holders"))
            .filter("holders > 1")
        )
        entries = lookup_join(postings, block_keys.hint("shuffle_hash"), ["shingle"])
        entries = entries.select("block", "doc_id").distinct()
        return entries.join(self._representatives("doc_id", "n_shingles"), "doc_id")

    def _tile_count(self, condition: Column) -> Column:
        weight = when(condition, col("n_shingles") + _SHINGLES_PER_UNIT).otherwise(0)
        return ceil(F.sum(weight) / (self._tile_weight * _SHINGLES_PER_UNIT))

    def _tile_pairs(self, entries: DataFrame) -> DataFrame:
        """Assign cells so any two entries in a block share one, unless both are ``in_core``."""
        in_core = col("in_core")
        n_outer = col("outer")
        n_inner = col("inner")
        tile_counts = entries.groupBy("block").agg(
            self._tile_count(~in_core).alias("outer"),
            self._tile_count(in_core).alias("inner"),
        )
        id_hash = xxhash64("doc_id")
        tile = when(in_core, n_outer + pmod(id_hash, n_inner)).otherwise(
            pmod(id_hash, n_outer)
        )
        partner_tiles = sequence(
            lit(0), when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
        )
        cell = least(tile, "partner") * (n_outer + n_inner) + greatest(tile, "partner")
        return (
            lookup_join(entries, tile_counts, ["block"])
            .withColumn("partner", explode(partner_tiles))
            .filter(tile != col("partner"))
            .select("block", cell.alias("cell"), "doc_id", "label", "n_shingles")
        )

    def _clusters(self, cells: DataFrame) -> DataFrame:
        """Cluster each cell's sets by candidate pairs, returning ``key``, ``doc_id`` and ``label``.

        The key is a hash of the member ids, so a cluster found in several cells is verified once.
        """
        threshold = self._threshold

        def find_clusters(cell: _DocumentGroup) -> Iterator[tuple]:
            initial_labels = cell.labels.copy()
            has_candidate = np.zeros(len(cell.labels), bool)
            for idx, candidates in find_candidate_pairs(
                cell.values, cell.sizes, threshold
            ):
                candidates = candidates[
                    initial_labels[candidates] != initial_labels[idx]
                ]
                has_candidate[idx] |= len(candidates) > 0
                has_candidate[candidates] = True
                if len(candidates := cell.apart_from(idx, candidates)):
                    cell.connect(idx, candidates)
            for label in set(cell.labels[has_candidate].tolist()):
                in_cluster = has_candidate & (cell.labels == label)
                key = xxhash.xxh3_128_digest(cell.doc_ids[in_cluster])
                for id_and_label in np.column_stack((cell.doc_ids, initial_labels))[
                    in_cluster
                ].tolist():
                    yield key, *id_and_label

        def extract_vectors(batch: pa.RecordBatch) -> list[np.ndarray]:
            offsets = arrays.sizes_to_offsets(batch["counts"].value_lengths())
            return np.split(batch["counts"].flatten().to_numpy(), offsets[1:-1])

        df = self._with_peers(cells.withColumn("key", concat_ws("/", "block", "cell")))
        vectors = self._profiles.select("doc_id", "counts")
        schema = "key binary, doc_id long, label long"
        return materialize(
            _apply_per_group(
                df.join(vectors, "doc_id"), extract_vectors, find_clusters, schema
            ).distinct()
        )

    def _with_peers(self, cells: DataFrame) -> DataFrame:
        """Apply the length filter: keep sets close enough in size to match another in the cell."""

        def sizes_compatible(smaller: Column, larger: Column) -> Column:
            return (
                smaller * self._threshold.denominator
                >= larger * self._threshold.numerator
            )

        size = col("n_shingles")
        window = Window.partitionBy("key").orderBy("n_shingles")
        has_peer = sizes_compatible(lag(size).over(window), size) | sizes_compatible(
            size, lead(size).over(window)
        )
        candidates = cells.withColumn("has_peer", has_peer).filter("has_peer")
        return candidates.select("key", "doc_id", "label", "n_shingles")

    def _spanning_links(self, clusters: DataFrame) -> DataFrame:
        return materialize(self._verify(clusters, every_link=False).drop("similarity"))

    def _verify(self, clusters: DataFrame, every_link: bool) -> DataFrame:
        """Return verified links: all if ``every_link``, else only those that merge components."""
        shingle_words = self._width
        threshold = self._threshold

        def verify_cluster(cluster: _DocumentGroup) -> Iterator[tuple]:
            sets = cluster.values
            sizes = cluster.sizes
            doc_ids = cluster.doc_ids.tolist()
            for idx, candidates in find_candidate_pairs(
                list(map(count_vector, sets)), sizes, threshold
            ):
                if not len(candidates := cluster.apart_from(idx, candidates)):
                    continue
                shingles = sets[idx]
                candidate_shingles = np.concatenate(
                    [sets[other_idx] for other_idx in candidates]
                )
                is_shared = (
                    shingles.take(
                        np.searchsorted(shingles, candidate_shingles), mode="clip"
                    )
                    == candidate_shingles
                )
                overlap = np.add.reduceat(
                    is_shared, arrays.sizes_to_offsets(sizes[candidates])[:-1]
                )
                union = sizes[idx] + sizes[candidates] - overlap
                is_match = (
                    overlap * threshold.denominator >= union * threshold.numerator
                )
                for other_idx, similarity in zip(
                    candidates[is_match], (overlap / union)[is_match], strict=True
                ):
                    yield *sorted((doc_ids[idx], doc_ids[other_idx])), similarity
                if not every_link:
                    cluster.connect(idx, candidates[is_match])

        def extract_shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for chunk in arrays.slice_batches([batch]):
                yield from build_shingle_sets(chunk["text"], shingle_words)

        cluster_members = clusters.join(
            self._representatives("doc_id", "n_shingles"), "doc_id"
        )
        df = self._documents.join(cluster_members.hint("shuffle_hash"), "doc_id")
        return _apply_per_group(
            df,
            extract_shingle_sets,
            verify_cluster,
            "doc_id long, other_id long, similarity double",
        )


def _apply_per_group(
    df: DataFrame,
    extract_values: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    process_group: Callable[[_DocumentGroup], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``process_group`` per ``key``. Most groups are tiny, so they share Arrow batches."""

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            columns = (
                batch[name].to_pylist()
                for name in ("key", "doc_id", "label", "n_shingles")
            )
            yield from zip(*columns, extract_values(batch), strict=True)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = [column.split()[0] for column in schema.split(",")]
        results = []
        for _, records in groupby(iter_records(batches), itemgetter(0)):
            _, *numeric_columns, group_values = zip(*records, strict=True)
            results += process_group(
                _DocumentGroup(*map(np.array, numeric_columns), group_values)
            )
            if len(results) >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(zip(*results, strict=True)), column_names)
                results = []
        if results:
            yield pa.record_batch(list(zip(*results, strict=True)), column_names)

    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "key")
    return partitioned.sortWithinPartitions("key", "doc_id").mapInArrow(
        process_partition, schema
    )
