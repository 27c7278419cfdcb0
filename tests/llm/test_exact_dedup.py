import hashlib
import re
from collections import defaultdict

import pytest

from pricetrail.llm.exact_dedup import ExactDeduplicator
from tests.llm.corpora import EDGE_CASE_ROWS, random_text, make_rng, write_documents
from tests.support import assert_same_rows


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        candidate = (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        groups[re.sub("[ \t-\r]", "", text or "").encode()].append(candidate)
    return [
        (
            candidate[-1],
            min(candidates)[-1],
            len(candidates),
            rank == 0,
            hashlib.sha256(key).hexdigest(),
        )
        for key, candidates in groups.items()
        for rank, candidate in enumerate(sorted(candidates))
    ]


def make_whitespace_duplicates():
    rng = make_rng()
    texts = [random_text(rng, count) for count in [*range(1, 60), 50_000]] + [
        "a\xa0b",
        "ab",
        "AB",
    ]
    separators = ["", " ", " ", "\r\n", "\v\f\t"]
    return [
        (i, rng.choice(texts).replace(" ", rng.choice(separators))) for i in range(200)
    ]


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_matches_brute_force_with_restarts_and_hash_collisions(
    spark, tmp_path, digest_bytes
):
    rows = [*make_whitespace_duplicates(), *EDGE_CASE_ROWS]

    def make_deduplicator():
        return ExactDeduplicator(
            spark, f"{tmp_path}/in box", f"{tmp_path}/state", digest_bytes
        )

    write_documents(tmp_path / "in box/b.parquet", rows[100:])
    assert_same_rows(
        make_deduplicator().update().verdicts().collect(), brute_force(rows[100:])
    )
    write_documents(tmp_path / "in box/a.parquet", rows[:100])
    assert_same_rows(
        make_deduplicator().update().update().verdicts().collect(), brute_force(rows)
    )
    assert any(tmp_path.glob("state/progress/groups/state/*/*/*.changelog"))


def test_batch_replay_is_idempotent(spark, tmp_path, monkeypatch):
    rows = [(1, "a b"), (2, "a  b"), (3, "c")]
    write_documents(tmp_path / "in/a.parquet", rows)
    deduplicator = ExactDeduplicator(spark, f"{tmp_path}/in", f"{tmp_path}/state")
    log_groups = deduplicator._log_groups

    def log_and_fail(changed_df, batch_id):
        log_groups(changed_df, batch_id)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        patch.setattr(deduplicator, "_log_groups", log_and_fail)
        deduplicator.update()
    assert_same_rows(deduplicator.update().verdicts().collect(), brute_force(rows))


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_documents(tmp_path / "documents.parquet", [])
    deduplicator = ExactDeduplicator(
        spark, f"{tmp_path}/documents.parquet", f"{tmp_path}/state"
    )
    assert deduplicator.update().verdicts().collect() == []
