"""End-to-end pipeline tests. The corpus is synthetic and uses a placeholder word for toxic content."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from claimstar.llm.frames import spill
from claimstar.runtime.scratch import materialize
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.llm.corpora import random_words
from tests.support import make_arrow_table, settings, to_tuples

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, toxic string, kept int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(output_dir, **rows_by_table):
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def corpus_dir(tmp_path):
    rng = random.Random(1)

    def make_text(n_words=100):
        return " ".join(random_words(rng, n_words))

    benchmark_item = make_text(30)
    footer = make_text(8)
    texts = {doc_id: make_text() + " blorg" * (doc_id < 20) for doc_id in range(80)}
    texts |= {
        100: texts[30],
        101: f"{texts[31]} and some more",
        102: f"{make_text()} {benchmark_item} {make_text()}",
    }
    texts |= {
        103: f"{make_text()}\n{footer}",
        104: f"own line\n{footer}!",
        105: None,
        106: "",
        None: make_text(50_000),
    }
    documents = [
        {"doc_id": doc_id, "text": text, "toxic": "?"}
        for doc_id, text in [*texts.items(), (40, texts[40])]
    ]
    labels = [(doc_id, 1, int(doc_id < 20)) for doc_id in range(5, 70)]
    return write_tables(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, benchmark_item)]
    )


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = [doc_id for (doc_id,) in to_tuples(docs, "doc_id")]
    for (name, stage), dropped_ids in zip(
        STAGES[:-1], [range(20), [40, 100], [101], [102]], strict=True
    ):
        docs = spill(stage(spark, docs, corpus_dir), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        assert sorted(
            (doc_id for (doc_id,) in to_tuples(docs, "doc_id")), key=str
        ) == sorted(expected_ids, key=str), name
    assert to_tuples(docs.where("doc_id = 104"), "text", "n_chars") == [("own line", 8)]
    assert {
        doc_id
        for (doc_id,) in to_tuples(STAGES[-1][1](spark, docs, corpus_dir), "doc_id")
    } == set(expected_ids)


def test_result_is_deterministic_after_shuffle_output_loss(
    spark, corpus_dir, monkeypatch
):
    expected = Counter(to_tuples(run(spark, corpus_dir)))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    materialized_labels = []

    def materialize_after_shuffle_loss(df, label):
        """Run the shuffles, then unregister their map outputs to force recomputation during the write."""
        internal_rdd = df._jdf.queryExecution().toRdd()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        materialized_labels.append(label)
        jdf = spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        )
        return materialize(DataFrame(jdf, spark), label)

    monkeypatch.setattr(
        "claimstar.llm.frames.materialize", materialize_after_shuffle_loss
    )
    monkeypatch.setattr(
        "claimstar.operators.graph.materialize", materialize_after_shuffle_loss
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert Counter(to_tuples(run(spark, corpus_dir))) == expected
    assert {name for name, _ in STAGES} <= set(materialized_labels)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert run(spark, write_tables(tmp_path)).collect() == []
