"""The stages from raw documents to packed sequences, on small odd tables."""

import pytest

import corpus_pipeline
from tests.llm.odd_rows import documents, saved
from tests.llm.test_operators import BASE, _prose

# made up for the test, like the secret in it
CLEAN = _prose(40, 300) + " password=hunter2hunter2"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    docs = documents(spark, [CLEAN, CLEAN, _prose(41, 400)])
    items = spark.createDataFrame([("t1", _prose(41, 400)), (None, None)], "item_id string, text string")
    return saved(tmp_path_factory.mktemp("tables"), documents=docs, benchmark=items)


def test_each_stage_decides(spark, tables):
    docs = first = spark.read.parquet(f"{tables}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, tables), "test_stage")
        assert docs.columns == first.columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    good, single, unseen, masked = left
    assert {100, 101, 102} <= set(good) and not {5, 6, 7, 8, 9, 10} & set(good)
    assert {100, 102} <= set(single) and not {101, 2, 3} & set(single)
    assert 102 not in unseen and masked[100].endswith(" [secret]") and masked[1] == BASE


def test_whole_run_and_an_empty_table(spark, tables, tmp_path):
    packed = corpus_pipeline.run(spark, tables)
    assert {100, 1} <= {r.doc_id for r in packed.collect()}
    empty = saved(tmp_path, documents=documents(spark).limit(0), benchmark=spark.read.parquet(f"{tables}/benchmark.parquet"))
    assert corpus_pipeline.run(spark, empty).isEmpty()
