import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricetrail.llm import queries
from pricetrail.llm.calibration import fit_sigmoid
from pricetrail.llm.lexicon import FOLDS, Lexicon
from pricetrail.llm.quality import fit_quality
from pricetrail.llm.toxicity import FEATURES, build_feature_matrix, fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    random_text,
    make_rng,
    words,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def ordinary(rng):
    return random_text(rng, 41)


def abusive(rng):
    # "grobnak" is a synthetic toxic stem that can take any suffix.
    return f"{random_text(rng, 20)} grobnak{words(rng, 1)[0]} {random_text(rng, 20)}"


def junk(rng):
    return "!! ".join(words(rng, 40)).upper()


def test_fit_sigmoid_recovers_known_coefficients(spark):
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 0.1, 20_000)
    is_positive = rng.random(len(scores)) < 1 / (1 + np.exp(1 - 30 * scores))
    df = spark.createDataFrame(
        pa.table({"score": scores, "label": is_positive.astype(int)})
    )
    assert fit_sigmoid(df, df.score, df.label) == pytest.approx((30, -1), rel=0.1)


def test_toxicity_features_match_expected_values():
    lexicon = Lexicon(
        pa.array(["idiot ", "grob"]), np.repeat([[0.9], [0.3]], FOLDS + 1, axis=1)
    )
    texts = pa.array(["You UTTER id1ot!! grobnak", "idiot", "", "you"])
    matrix = build_feature_matrix(lexicon, texts, np.full(4, FOLDS))
    assert dict(zip(FEATURES, matrix[0], strict=True)) == {
        "strongest_term": 0.9,
        **{"weak_terms": 2, "medium_terms": 1, "strong_terms": 1},
        **{"weak_density": 0.5, "medium_density": 0.25, "strong_density": 0.25},
        **{
            "second_person_proximity": 0.45,
            "second_person_rate": 0.25,
            "capitals_rate": 0.25,
        },
        **{"punctuation_rate": 0.5, "exclamation_rate": 0.5, "obfuscation_rate": 0.25},
    }
    assert (
        matrix[1, FEATURES.index("second_person_proximity")] == 0
        and not matrix[2].any()
    )


@pytest.mark.parametrize(
    ("fit", "zero", "one"),
    [(fit_toxicity, ordinary, abusive), (fit_quality, junk, ordinary)],
)
def test_learns_from_labels_and_scores_edge_case_rows(spark, fit, zero, one):
    rng = make_rng()
    rows = [(i, (one if i % 3 == 0 else zero)(rng)) for i in range(400)]
    label_rows = [
        *((i, int(i % 3 == 0)) for i in range(300)),
        (0, 1),
        (1, None),
        (None, 1),
        (900, 0),
    ]
    model = fit(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )
    long_doc = (500, random_text(rng, 400_000) + " " + one(rng))
    scored = model.score(
        make_documents_df(spark, [*rows[300:], long_doc, *EDGE_CASE_ROWS])
    ).select("doc_id", "score")
    scores = scored.collect()
    assert "Exchange" not in get_executed_plan(scored)
    assert len(scores) == 101 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores = dict(scores)
    assert [i for i in [*range(300, 400), 500] if scores[i] >= 0.5] == [
        *range(300, 400, 3),
        500,
    ]
    assert scores[900] == scores[901]


@pytest.mark.parametrize(("fit", "default"), [(fit_toxicity, 0.0), (fit_quality, 0.5)])
def test_empty_tables(spark, fit, default):
    model = fit(make_documents_df(spark, []), labels(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert (
        model.score(make_documents_df(spark, [(1, "plain words")])).first().score
        == default
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
        (queries.quality_scores, "quality", 4, 2, 0.7),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, data_dir, tmp_path, query, label, folds, fold, threshold
):
    true_labels = pq.read_table(f"{data_dir}/sf0.1/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]
        for row in true_labels
        if zlib.crc32(b"%d" % row["doc_id"]) % folds == fold
    }
    flipped_labels = [
        row | {label: 1 - row[label]} if row["doc_id"] in held_out else row
        for row in true_labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{data_dir}/sf0.1/documents.parquet", tmp_path)

    result = collect_by_id(query(spark, str(tmp_path)))
    assert {
        row["doc_id"] for row in true_labels if result[row["doc_id"]].held_out
    } == held_out
    assert all(row.predicted == (row.score >= threshold) for row in result.values())
    for expected in (0, 1):
        doc_ids = [
            row["doc_id"]
            for row in true_labels
            if row["doc_id"] in held_out and row[label] == expected
        ]
        assert (
            np.mean([result[doc_id].predicted == expected for doc_id in doc_ids])
            >= 0.93
        )
