import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from jobsieve.llm import pieces
from jobsieve.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_arrow_documents,
    assert_columns_preserved,
    prose,
)

_rng = random.Random(0)
FIRST, SECOND, LEAKED, BANNER = (
    prose(_rng, num_words) for num_words in (30_000, 40, 12, 6)
)
TEXTS = [
    (1, f"{BANNER}\n{FIRST}"),
    (2, f"{SECOND}\n{BANNER}"),
    (2, f"{SECOND}\n{BANNER}"),
    (3, f"{FIRST} ka"),
    (4, f"{prose(_rng, 20)} {LEAKED}"),
    (5, "12345 678"),
    (6, None),
    (7, ""),
    (None, "kalo miré"),
]


def write_corpus(data_dir, rows):
    docs = to_arrow_documents(rows)
    extra_columns = {"lang": [None, "xx"] * len(rows), "source": [None] * len(rows)}
    extra_columns |= dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(rows))
    for name, column in extra_columns.items():
        docs = docs.append_column(name, pa.array(column[: len(rows)], pa.string()))
    docs = docs.append_column("n_chars", pa.nulls(len(rows), pa.int64()))
    pq.write_table(docs, data_dir / "documents.parquet")
    benchmark = pa.table({"item_id": [1, None], "text": [LEAKED, None]})
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, TEXTS)
    doc_ids_by_stage = {}
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        doc_ids_by_stage[name] = [
            row.doc_id for row in docs_df.select("doc_id").orderBy("doc_id").collect()
        ]
    assert doc_ids_by_stage == {
        "language_id": [None, 1, 2, 2, 3, 4],
        "line_dedup": [None, 1, 2, 2, 3, 4],
        "simhash_near_dedup": [None, 1, 2, 4],
        "decontamination": [None, 1, 2],
        "sentencepiece": [None, 1, 2],
    }
    rows = (
        pieces.decode(docs_df, pieces.Vocabulary.load(), into="decoded")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in rows] == ["kalo miré", f"{BANNER}\n{FIRST}", SECOND]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert_columns_preserved(rows)


@pytest.mark.parametrize("place, rows_left", [(1, 9), (2, 7), (3, 8), (4, 9)])
def test_downstream_stages_handle_unfiltered_edge_cases(
    spark, tmp_path, place, rows_left
):
    data_dir = write_corpus(
        tmp_path, [(doc_id, "short" if doc_id == 3 else text) for doc_id, text in TEXTS]
    )
    _, stage = corpus_pipeline.STAGES[place]
    rows = stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    ).collect()
    assert len(rows) == rows_left
    assert_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_corpus_without_text_produces_empty_output(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    assert result_df.collect() == [] and "piece_ids" in result_df.columns
