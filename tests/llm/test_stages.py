import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from pricetrail.llm.corpus import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    make_rng,
    write_documents,
)

BENCHMARK_QUESTION = "which of these eleven made up words is the very last one"


@pytest.fixture
def folder(tmp_path):
    empty_labels = pa.schema({"doc_id": "int64", "toxic": "int32"}).empty_table()
    pq.write_table(empty_labels, tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        tmp_path / "benchmark.parquet",
    )
    write_documents(tmp_path / "documents.parquet", [])
    return str(tmp_path)


def test_each_stage_applies_its_filter_and_preserves_other_data(spark, folder):
    rng = make_rng()
    first_text = random_text(rng, 200)
    second_text = random_text(rng, 30)
    third_text = random_text(rng, 40)
    rows = [
        (1, f"{first_text}\nSubscribe to our letter."),
        # Synthetic toxic example.
        (2, "you worthless idiot"),
        (3, f"{second_text}\nSubscribe to our letter!"),
        (4, first_text),
        (5, f"Reposted with thanks {first_text}"),
        (6, f"{third_text} ({BENCHMARK_QUESTION})"),
        (7, f"Answer: {BENCHMARK_QUESTION}"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage_fn(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(
                row.doc_id for row in docs_df.filter("doc_id BETWEEN 1 AND 7").collect()
            )
        )
    assert ids_by_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 6, 7],
        [1, 3, 6],
    ]

    output_rows = docs_df.collect()
    edge_cases = {doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None}
    expected = {1: rows[0][1], 3: second_text, 6: f"{third_text} ()"} | edge_cases
    assert {row.doc_id: row.text for row in output_rows} == expected
    assert all(
        row.n_chars == len(row.text) for row in output_rows if row.text is not None
    )
    assert {row.clean_text for row in output_rows} == {"extra"}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in output_rows}


def test_empty_corpus_returns_no_pieces(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
