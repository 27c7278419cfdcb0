"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "features",
    "document",
    "label",
    "count",
    "start",
    "length",
    "key",
    "line",
    "lines",
    "digest",
    "block",
    "f",
    "clean_text",
    "component_id",
    "row",
    "vector",
    "probability",
)
SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    }
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (
        903,
        "a row that was delivered twice, word for word, by some careless upstream job",
    ),
    (
        903,
        "a row that was delivered twice, word for word, by some careless upstream job",
    ),
    (904, "one id"),
    (904, "two texts"),
    (905, None),
    (905, None),
    (None, "a text that has no id"),
    (None, None),
    (-(2**63), "the least id ✓ with\x00a NUL and an emoji 🙂"),
    (2**63 - 1, "the greatest id"),
]

_SYLLABLES = (
    "an",
    "be",
    "cor",
    "di",
    "én",
    "fa",
    "gü",
    "ho",
    "in",
    "ja",
    "ko",
    "lu",
    "Mi",
    "no",
)


def words(rng, num_words):
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(rng, num_words):
    return " ".join(words(rng, num_words))


def make_rng(seed=0):
    return random.Random(seed)


def table(rows):
    extra = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    return pa.Table.from_pylist(
        [{"doc_id": i, "text": t, **extra} for i, t in rows], SCHEMA
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(table(rows))


def write_documents(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows), path)


def deduplicate_by_id(rows):
    """Keep the maximum text per non-null id, sorted by id, to mirror cross-document operators."""
    text_by_id = {}
    for doc_id, text in rows:
        if doc_id is not None:
            text_by_id[doc_id] = max(text_by_id.get(doc_id, ""), text or "")
    return dict(sorted(text_by_id.items()))


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def sample_rows(data_dir, scale_factor="sf0.001"):
    rows = pq.read_table(f"{data_dir}/{scale_factor}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
