import pytest

from pricetrail.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    deduplicate_by_id,
    get_executed_plan,
    random_text,
    make_rng,
)


def within_edit_distance(left, right, max_edits):
    """Return whether the edit distance is at most ``max_edits``."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    pairs = enumerate(zip(left, right, strict=False))
    prefix_len = next(
        (pos for pos, (a, b) in pairs if a != b), min(len(left), len(right))
    )
    suffix_pairs = (
        (left[prefix_len + a :], right[prefix_len + b :])
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
    return any(
        within_edit_distance(*suffixes, max_edits - 1) for suffixes in suffix_pairs
    )


def brute_force(rows, max_edits, min_length=10):
    seen_lines, expected = set(), {}
    for doc_id, text in deduplicate_by_id(rows).items():
        retained_lines = []
        for line in text.split("\n"):
            candidates = (
                seen for seen in seen_lines if min(len(line), len(seen)) >= min_length
            )
            fuzzy_matches = (
                within_edit_distance(line, seen, max_edits) for seen in candidates
            )
            if not line.strip(" \t\v\f\r") or not (
                line in seen_lines or any(fuzzy_matches)
            ):
                retained_lines.append(line)
            if line.strip(" \t\v\f\r"):
                seen_lines.add(line)
        expected[doc_id] = "\n".join(retained_lines)
    return expected


def run_line_dedup(spark, rows, **options):
    result = collect_by_id(dedup_lines(make_documents_df(spark, rows), **options))
    return {doc_id: row.clean_text for doc_id, row in result.items()}


def make_edited_rows(word_counts):
    rng = make_rng()
    lines = [random_text(rng, count) for count in word_counts] + [
        "a" * 30,
        "ab" * 6,
        "",
        "  ",
    ]

    def apply_random_edits(line):
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
            inserted = rng.choice(["", "a", "é", "🙂"])
            n_deleted = rng.randint(0, 1)
            line = line[:pos] + inserted + line[pos + n_deleted :]
        return line

    texts = [
        "\n".join(map(apply_random_edits, rng.choices(lines, k=rng.randint(1, 8))))
        for _ in range(70)
    ]
    return [
        *zip(rng.sample(range(800), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(("edits", "longest"), [(0, 9), (1, 700), (2, 5)])
def test_matches_brute_force(spark, edits, longest):
    rows = make_edited_rows([1, 2, 2, 3, 4, longest // 9 + 1, longest])
    assert run_line_dedup(spark, rows, max_edits=edits) == brute_force(rows, edits)


def test_detects_edit_at_any_position_with_skewed_prefixes(spark, large_data_plans):
    rng, rows = make_rng(), []
    for pos in range(41):
        for n_deleted, inserted in ((0, "#"), (1, "#"), (1, "")):
            line = ("all lines begin alike " + random_text(rng, 20))[:40]
            rows.append(
                (len(rows), f"{line}\n{line[:pos]}{inserted}{line[pos + n_deleted :]}")
            )
    assert run_line_dedup(spark, rows) == {
        doc_id: text.split("\n")[0] for doc_id, text in rows
    }


def test_reports_counts_and_deduplicates_long_lines(spark):
    long_line = random_text(make_rng(), 40_000)
    rows = [
        (1, f"Read our terms.\n\nok\n{long_line}"),
        (2, f"Read our terms!\nok\n\nOk\n{long_line}s\nnew"),
    ]
    result = dedup_lines(make_documents_df(spark, rows))
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)
    assert tuple(collect_by_id(result)[2])[:5] == (2, 5, 1, 2, "\nOk\nnew")


def test_handles_long_single_character_runs(spark):
    rows = [(n, "-" * (60_000 + n)) for n in (0, 1, 3)]
    assert run_line_dedup(spark, rows) == dict(rows) | {1: ""}


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == {}
