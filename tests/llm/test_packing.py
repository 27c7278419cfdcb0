import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetrail.llm import queries
from pricetrail.llm.cutting_stock import (
    find_best_pattern,
    plan_patterns,
    solve_relaxation,
)
from pricetrail.llm.packing import pack_documents, assemble_sequences
from pricetrail.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    deduplicate_by_id,
    random_text,
    sample_rows,
    make_rng,
)


def token_id_bytes(rows):
    """Return each document's token IDs plus the EOS ID, in the byte format used by packed pieces."""
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    return {
        doc_id: bytes(
            np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        )
        for doc_id, text in deduplicate_by_id(rows).items()
    }


def contiguous_group_lengths(pieces, group_col, offset_col):
    """Return the total length of each group, asserting that its pieces are contiguous."""
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == totals[piece[group_col]] and piece.length > 0
        totals[piece[group_col]] += piece.length
    return totals


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    definition = (
        Path(queries.default_tokenizer()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    rng = make_rng()
    fragments = [*"  \n\t\xa0 \x85\x1c'sé1.<🙂日", " the", "'ll", "<|endoftext|>"]
    common_chars = [
        *map(chr, [*range(0x800), *range(0x2000, 0x2040)]),
        *[" ", "a", "1", "!"] * 300,
    ]
    for alphabet in [fragments, common_chars] * 10:
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 20))) for _ in range(200)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_encoder_handles_long_runs_of_letters_or_spaces():
    texts = ["x" * 10**6, "a" + " " * 10**6 + "b"]
    path = Path(queries.default_tokenizer())
    ids, _ = Encoder(path.read_text(encoding="utf-8")).encode(pa.array(texts))
    assert Tokenizer.from_file(str(path)).decode(ids.tolist()) == "".join(texts)


def test_knapsack_matches_brute_force():
    lengths = np.array([9, 7, 4, 3])
    rng = np.random.default_rng(0)
    feasible_patterns = [
        counts for counts in product(range(8), repeat=4) if lengths @ counts <= 23
    ]
    for prices in rng.normal(0.3, 0.3, (30, 4)):
        pattern = find_best_pattern(lengths, prices, 23)
        assert lengths @ pattern <= 23
        assert prices @ pattern == pytest.approx(
            max(prices @ counts for counts in feasible_patterns)
        )


def test_relaxation_reaches_the_known_optimum_of_chvatals_example():
    lengths = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    columns, amounts = solve_relaxation(lengths, demand, 100, gap=0)
    assert amounts.sum() == pytest.approx(452.25)
    assert amounts @ columns == pytest.approx(demand)


@settings(max_examples=60, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 31), st.integers(1, 10**11), max_size=12))
def test_rounded_patterns_fit_capacity_with_bounded_residual_demand(histogram):
    residual = Counter(histogram)
    for pattern in plan_patterns(histogram, 32):
        assert sum(pattern.lengths) <= 32
        residual.subtract(
            {length: n * pattern.uses for length, n in Counter(pattern.lengths).items()}
        )
    assert min(residual.values(), default=0) >= 0
    assert sum(length * count for length, count in residual.items()) <= 32 * len(
        histogram
    )


def test_each_token_belongs_to_one_piece_and_one_sequence(spark):
    rng = make_rng()
    rows = [(i, random_text(rng, rng.randint(1, 50))) for i in range(300)]
    rows += [
        *((i, "a" + " a" * 38) for i in range(300, 600)),
        (600, random_text(rng, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), queries.default_tokenizer(), sequence_length=64
    )
    pieces = packed_df.collect()
    expected = token_id_bytes(rows)
    assert contiguous_group_lengths(pieces, "doc_id", "start") == {
        i: len(ids) // 4 for i, ids in expected.items()
    }
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64).collect()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(expected[piece.doc_id]) // 4
        assert (
            piece.ids == expected[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
        assert (
            piece.ids
            == sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        )
    sizes = contiguous_group_lengths(pieces, "sequence_id", "offset")
    assert all(63 <= sizes[sequence_id] <= 64 for sequence_id in range(len(sizes) - 1))
    assert all(
        len(row.ids) == 4 * (sizes[i] + row.padding) for i, row in sequences.items()
    )


def test_remainders_with_complementary_lengths_are_not_split(spark):
    rows = [
        (i, "a" + " a" * (size - 2)) for i, size in enumerate([10, 6, 9, 7] * 5 + [4])
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), queries.default_tokenizer(), sequence_length=16
    )
    assert packed_df.count() == len(rows)
    assert (
        sorted(len(row.ids) // 4 for row in assemble_sequences(packed_df, 16).collect())
        == [4] + [16] * 10
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), queries.default_tokenizer()
        ).collect()
        == []
    )


def test_query_on_sample_documents(spark, data_dir):
    pieces = queries.packed_pieces(spark, f"{data_dir}/sf0.001").collect()
    expected = token_id_bytes(sample_rows(data_dir))
    assert contiguous_group_lengths(pieces, "doc_id", "start") == {
        i: len(ids) // 4 for i, ids in expected.items()
    }
    for piece in pieces:
        expected_bytes = expected[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        assert piece.ids_crc32 == zlib.crc32(expected_bytes)
    sizes = contiguous_group_lengths(pieces, "sequence_id", "offset").values()
    assert max(sizes) == 1024 and sum(sizes) > 0.99 * 1024 * (len(sizes) - 1)
