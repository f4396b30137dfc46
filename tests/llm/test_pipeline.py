"""End-to-end pipeline tests on a synthetic corpus with injected insults, duplicates and benchmark passages."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from cardwarden.llm import plans
from cardwarden.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words
from tests.support.tables import create_df


def write_tables(spark, data_dir, rows, labels, items):
    documents(spark, rows, clashing=True).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = random_words(rng, 300)
    passage = " ".join(random_words(rng, 30))
    texts = {n: " ".join(rng.choices(vocabulary, k=80)) for n in range(300)}
    toxic_ids = set(range(0, 300, 5))
    texts |= {n: f"{texts[n]} you dunderhead nincompoop" for n in toxic_ids}
    texts |= {
        301: texts[1],
        302: f"{texts[2]} and more",
        303: f"{texts[3]} {passage} {passage}",
    }
    rows = [*((n, text, "abc"[n % 3]) for n, text in texts.items()), *EDGE_CASE_ROWS]
    data_dir = write_tables(
        spark,
        tmp_path,
        rows,
        [(n, int(n in toxic_ids)) for n in range(200)],
        [(0, passage)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs_df.columns
    id_counts = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    original, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts
    assert non_toxic == original - Counter(toxic_ids)
    assert deduplicated == non_toxic - Counter([301, 302, 907, 908])
    assert decontaminated == deduplicated - Counter([303])
    assert (
        decontaminated != mixed <= decontaminated + decontaminated and sharded == mixed
    )
    assert docs_df.columns == [*columns, "size", "shard", "slot"]
    assert docs_df.select("shard", "slot").distinct().count() == mixed.total()


def test_filters_new_batch_with_model_trained_on_stored_labels(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = random_words(rng, 300)

    def generate_text(is_toxic):
        return (
            " ".join(rng.choices(vocabulary, k=80))
            + " you dunderhead nincompoop" * is_toxic
        )

    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    data_dir = write_tables(
        spark, tmp_path, [(n, generate_text(label)) for n, label in labels], labels, []
    )
    batch_df = documents(
        spark,
        [
            (0, generate_text(False)),
            (1, generate_text(True)),
            (1000, generate_text(False)),
            (1001, generate_text(True)),
        ],
    )
    assert {
        row.doc_id for row in plans.remove_toxic(spark, batch_df, data_dir).collect()
    } == {0, 1000}


def test_run_deletes_intermediate_files_and_keeps_input_and_result(
    spark, tmp_path, monkeypatch
):
    stage_inputs = []

    def record_input_files(spark, docs_df, sf_dir):
        stage_inputs.append(docs_df.inputFiles())
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", record_input_files)] * 3)
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [(1, "one text")], [], [])
    )
    assert [
        {Path(urlparse(file).path).exists() for file in files} for files in stage_inputs
    ] == [{True}, {False}, {False}]
    assert result_df.count() == 1


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [([], set()), ([(1, "one text", None), (2, "One  text", None)], {1})],
)
def test_runs_end_to_end_without_labels_or_benchmark(spark, tmp_path, rows, survivors):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [], []))
    assert {row.doc_id for row in result_df.collect()} == survivors
