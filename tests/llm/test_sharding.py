import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from cardwarden.llm import plans
from cardwarden.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.results import assert_same_rows


def get_validated_shard_sizes(rows, num_shards):
    """Return the size of each shard in bytes, after checking that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(num_shards))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(row.size for row in rows_by_shard[shard]) for shard in range(num_shards)
    ]


def test_shard_sizes_meet_tolerance_despite_duplicate_text_skew(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    text_expr = "if(id % 3 = 0, 'copy', repeat(string(id), id % 9)) as text"
    corpus_df = spark.range(30_000).selectExpr("id as doc_id", text_expr)
    sharded_df = assign_shards(corpus_df, 7, tolerance=0.002).withColumn(
        "task", spark_partition_id()
    )
    rows = sharded_df.collect()
    sizes = get_validated_shard_sizes(rows, 7)
    assert len(rows) == 30_000
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.004)
    assert (
        max(sum(row.task == partition_id for row in rows) for partition_id in range(16))
        < 6_000
    )


def test_custom_key_is_sorted_across_shards_with_optimal_boundaries(spark):
    rng = random.Random(2)
    keys = {
        -(2**63) + 1,
        2**63 - 1,
        *range(50),
        *(rng.randrange(2 ** rng.randrange(1, 63)) for _ in range(200)),
    }
    corpus_df = documents(
        spark, [(key, "x" * rng.randrange(200)) for key in [None, *keys]]
    )
    sharded_df = assign_shards(corpus_df, 5, col("doc_id"), tolerance=0)
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [row.doc_id for row in rows] == [None, *sorted(keys)]
    total_bytes = sum(get_validated_shard_sizes(rows, 5))
    offset = 0
    for row in rows:
        assert row.shard == int((offset + row.size / 2) * 5 / total_bytes)
        offset += row.size


def test_edge_case_rows_get_same_assignment_regardless_of_partitioning(spark, tmp_path):
    corpus_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    sharded_df = assign_shards(corpus_df.withColumn("shard", lit("old")), 40)
    assert sum(get_validated_shard_sizes(sharded_df.collect(), 40)) == sum(
        len((text or "").encode()) + 16 for _, text, _ in EDGE_CASE_ROWS
    )
    assert_same_rows(
        sharded_df.drop("size", "shard", "slot"),
        add_conflicting_columns(EDGE_CASE_ROWS),
    )
    write_shards(assign_shards(corpus_df.repartition(3), 40), str(tmp_path / "shards"))
    assignment_cols = "doc_id", "text", "shard", "slot"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*assignment_cols),
        sharded_df.select(*assignment_cols),
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_sample_shards_are_balanced_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir, capsys
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    sharded_df = plans.document_shards(spark, sample_dir)
    sharded_df.explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )

    rows = sharded_df.collect()
    assert_same_rows(
        (row[:3] for row in rows),
        ((n, len(text) + 16, zlib.crc32(text)) for n, text in texts.items()),
    )
    sizes = get_validated_shard_sizes(rows, 40)
    assert sizes == pytest.approx(
        [sum(sizes) / 40] * 40, abs=max(row.size for row in rows)
    )
