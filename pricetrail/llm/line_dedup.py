"""Remove exact and near-duplicate lines across the corpus, keeping the first occurrence.

Two lines within edit distance ``k`` become equal after deleting at most ``k`` characters from each.
The deletion variants of all distinct lines are therefore hashed and joined, and each candidate pair
is verified by edit distance. Each variant is joined only to the earliest line that produced it for
a given set of deletions, which avoids an all-pairs join within a group.

For a single edit, the search is coarse-to-fine: first delete either half of a line, then each of a
few blocks. Single characters are deleted only within a block whose removal made two lines equal.
This misses no matches and keeps the cost nearly linear in line length. Only DataFrame operations
are used, and lines are shuffled as digests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_sort,
    call_function,
    cbrt,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    inline,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pricetrail.llm.corpus import (
    text_digest,
    deduplicate_by_id,
    materialize,
    select_texts,
)
from pricetrail.operators.joins import lookup_join

_LINE_KEY = ["doc_id", "line_no"]


def dedup_lines(
    documents: DataFrame, max_edits: int = 1, min_near_chars: int = 10
) -> DataFrame:
    """Remove lines within ``max_edits`` of an earlier line, ordered by id and line number.

    Returns ``doc_id``, ``n_lines`` (non-blank lines), ``n_exact`` and ``n_near`` (lines removed),
    ``clean_text`` and the full input row as ``document``. Lines are compared against the original
    input. Blank lines are kept, and lines shorter than ``min_near_chars`` only match exactly. For
    ``max_edits`` above 1, the cost per line is O(length ** max_edits).

    Null text is treated as empty. Null and duplicate ids are handled by :func:`deduplicate_by_id`.
    Empty input returns an empty DataFrame.
    """
    documents = deduplicate_by_id(documents)
    lines = _explode_lines(select_texts(documents))
    half_hashes = when(
        col("chars") >= min_near_chars, _gap_signatures(lambda _: lit(2), _context_hash)
    )
    first_occurrence = F.min(struct(*_LINE_KEY, "halves")).alias("first")
    distinct_lines = materialize(
        lines.select(
            *_LINE_KEY, text_digest("line").alias("digest"), half_hashes.alias("halves")
        )
        .groupBy("digest")
        .agg(first_occurrence)
        .select("first.*")
    )
    near_duplicates = _find_near_duplicates(
        _windows(select_texts(documents), distinct_lines, max_edits), max_edits
    )
    line_nos_by_doc = (
        distinct_lines.select(*_LINE_KEY)
        .unionByName(
            near_duplicates.withColumnRenamed("line_no", "near_no"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            collect_list("line_no").alias("firsts"),
            collect_set("near_no").alias("near"),
        )
    )
    return _rebuild_documents(documents, line_nos_by_doc)


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _explode_lines(documents: DataFrame) -> DataFrame:
    lines = documents.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(~_is_blank(col("line"))).withColumn("chars", F.length("line"))


def _gap_signatures(
    block_count_fn: Callable[[Column], Column], signature_fn: Callable[..., Column]
) -> Column:
    """Split ``line`` into blocks and compute a signature with each block omitted in turn.

    The line is split twice: at its actual length, and assuming one character is an insertion. This
    aligns its block boundaries with those of any line within one edit.
    """

    def build_signatures(length: Column) -> Column:
        num_blocks = block_count_fn(length)

        def build_gap_signature(block: Column) -> Column:
            start, stop = (
                call_function("div", length * b, num_blocks) for b in (block, block + 1)
            )
            return signature_fn(length, start.cast("int"), (length - stop).cast("int"))

        return transform(sequence(lit(0), num_blocks - 1), build_gap_signature)

    length = col("chars").cast("long")
    return concat(build_signatures(length), build_signatures(length - 1))


def _context_hash(length: Column, before: Column, after: Column) -> Column:
    """Hash the prefix and suffix surrounding an omitted block."""
    suffix = substring("line", col("chars") - after + 1, after)
    return xxhash64(length, before, substring("line", 1, before), suffix)


def _context_and_window(length: Column, before: Column, after: Column) -> Column:
    window = substring("line", before + 1, col("chars") - before - after)
    return struct(
        _context_hash(length, before, after).alias("context"), window.alias("window")
    )


def _filter_shared_contexts(signatures: DataFrame) -> DataFrame:
    shared_contexts = (
        signatures.groupBy("context").count().filter("count > 1").select("context")
    )
    return lookup_join(
        signatures, shared_contexts.hint("shuffle_hash"), ["context"], "left_semi"
    )


def _windows(
    documents: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return substrings where a line may differ from a near-duplicate, with their ``context``."""
    candidates = distinct_lines.select(*_LINE_KEY, explode("halves").alias("context"))
    if max_edits <= 1:
        candidates = _filter_shared_contexts(candidates)
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        collect_set("line_no").alias("line_nos")
    )
    line = col("lines")[col("line_no")]
    lines = (
        documents.join(candidates_by_doc.hint("shuffle_hash"), "doc_id")
        .select("doc_id", split("text", "\n").alias("lines"), "line_nos")
        .select("doc_id", "lines", explode("line_nos").alias("line_no"))
        .select(*_LINE_KEY, line.alias("line"), F.length(line).alias("chars"))
    )
    if max_edits > 1:
        return materialize(
            lines.select(
                *_LINE_KEY, lit(0).alias("context"), col("line").alias("window")
            )
        )
    # Balance the cost of hashing contexts, blocks * length, and variants, (length / blocks) ** 2.
    signatures = _gap_signatures(
        lambda length: floor(cbrt(2 * length)) + 1, _context_and_window
    )
    return materialize(
        _filter_shared_contexts(
            materialize(lines.select(*_LINE_KEY, inline(signatures)))
        )
    )


def _find_near_duplicates(windows: DataFrame, max_edits: int) -> DataFrame:
    """Return lines with a window within ``max_edits`` of an earlier window in the same context."""
    windows = windows.select(struct(*_LINE_KEY, "context").alias("place"), "window")
    variants = windows.select(
        "place",
        col("window").alias("variant"),
        (F.length("window") + 1).alias("cut"),
        lit(0).alias("cuts"),
    )
    for _ in range(max_edits):
        # Delete from right to left; position 0 means no deletion.
        delete_positions = explode(sequence(lit(0), greatest(col("cut") - 1, lit(0))))
        next_variant = when(col("cut") > 0, overlay("variant", lit(""), "cut", 1))
        variants = variants.withColumn("cut", delete_positions).withColumns(
            {
                "variant": coalesce(next_variant, "variant"),
                "cuts": xxhash64("cuts", "cut"),
            }
        )
    variant_keys = variants.select(
        xxhash64("place.context", "variant").alias("key"), "cuts", "place"
    )
    earliest = variant_keys.groupBy("key", "cuts").agg(F.min("place").alias("earlier"))
    # Deduplicate: different deletions in a run of identical characters yield the same variant.
    earliest = earliest.select("key", "earlier").distinct()
    candidate_pairs = (
        variant_keys.join(earliest, "key")
        .filter("earlier < place")
        .select("place", "earlier")
    )
    return (
        candidate_pairs.distinct()
        .join(windows, "place")
        .join(windows.toDF("earlier", "earlier_window"), "earlier")
        .filter(levenshtein("window", "earlier_window", max_edits) > 0)
        .select("place.doc_id", "place.line_no")
    )


def _rebuild_documents(documents: DataFrame, line_nos_by_doc: DataFrame) -> DataFrame:
    df = documents.select(col("doc_id").cast("long"), struct("*").alias("document"))
    df = df.join(line_nos_by_doc.hint("shuffle_hash"), "doc_id", "left").withColumns(
        {
            "lines": split(coalesce("document.text", lit("")), "\n"),
            "firsts": coalesce("firsts", array()),
            "near": coalesce("near", array()),
        }
    )
    blank_line_nos = array_compact(
        transform("lines", lambda line, i: when(_is_blank(line), i))
    )
    retained_line_nos = array_sort(concat(array_except("firsts", "near"), "blanks"))
    nonblank_count = size("lines") - size("blanks")
    return df.withColumn("blanks", blank_line_nos).select(
        "doc_id",
        nonblank_count.alias("n_lines"),
        (nonblank_count - size("firsts")).alias("n_exact"),
        size("near").alias("n_near"),
        array_join(transform(retained_line_nos, lambda i: col("lines")[i]), "\n").alias(
            "clean_text"
        ),
        "document",
    )
