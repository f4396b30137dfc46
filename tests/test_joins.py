import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from cardwarden.operators.as_of import join_as_of
from cardwarden.operators.joins import (
    prune_stored_ids,
    lookup_join,
    sifted,
    filter_new_keys,
    filter_new_rows,
)
from tests.support.results import assert_same_rows
from tests.support.tables import create_df


def test_null_join_keys_never_match(spark):
    df = create_df(spark, "key string", [("a",), ("",), (None,)])
    dim_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_same_rows(
        lookup_join(df, dim_df, "key", "left"), [("a", 1), ("", None), (None, None)]
    )
    assert_same_rows(filter_new_keys(df, dim_df, "key"), [("",)])


def test_filter_new_rows_drops_all_duplicates_of_stored_row_with_nulls(spark):
    df = create_df(spark, "a string, b int", [(None, 1), (None, 1), ("", 1), ("", 1)])
    assert_same_rows(
        filter_new_rows(df, create_df(spark, "a string, b int", [(None, 1)])),
        [("", 1), ("", 1)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_aqe_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, capsys, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=6).withColumn(
        "key", when(col("id") % 20 == 0, col("id") % 997).otherwise(1)
    )
    dim_df = spark.range(3000).groupBy((col("id") % 997).alias("key")).count()
    totals_df = lookup_join(df, dim_df, "key", how).groupBy("key").agg(F.sum("id"))
    assert sum(total for _, total in totals_df.collect()) == sum(range(60_000))
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salting_balances_hot_and_null_keys_without_changing_the_result(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    df = spark.range(30_000).selectExpr(
        "id", "case id % 3 when 0 then 'hot' when 1 then string(id % 500) end as key"
    )
    dim_df = create_df(
        spark,
        "key string, value int",
        [("hot", -1), (None, -2), *((str(n), n) for n in range(400))],
    )
    salted_df = lookup_join(df, dim_df, "key", how, salt_by="id")
    assert_same_rows(salted_df, df.join(dim_df, "key", how).select(*salted_df.columns))
    partition_sizes = [
        size for _, size in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_prune_stored_ids_stays_selective_with_outlier_ids(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    stored_ids = range(-500, 100_000)
    incoming_ids = {-(2**63), -1, 5, *range(99_990, 101_000), 2**63 - 1}
    pruned_df = prune_stored_ids(
        spark.range(stored_ids.start, stored_ids.stop),
        create_df(spark, "id bigint", zip([*incoming_ids, None])),
        "id",
    )
    retained_ids = {row.id for row in pruned_df.collect()}
    assert retained_ids >= incoming_ids.intersection(stored_ids)
    assert len(retained_ids) < 1000


@pytest.mark.parametrize("many_versions", [0, 1000])
def test_as_of_join_picks_active_version_with_latest_start(spark, many_versions):
    rng = random.Random(5)

    def to_timestamp(tick):
        return (
            None
            if tick is None
            else datetime(2024, 1, 1)
            + timedelta(hours=tick // 3, microseconds=tick % 3)
        )

    versions = [
        (
            key,
            to_timestamp(start),
            to_timestamp(
                rng.choice(
                    [start + rng.randrange(-1, 5), start + rng.randrange(40), None]
                )
            ),
            rng.choice([0, 0, 0, 1, None]),
        )
        for key in "abcde"
        for start in rng.sample(range(100), 25)
    ]
    events = [
        (key, to_timestamp(tick))
        for key in [*"abcdez", None]
        for tick in [*range(-3, 150), None]
    ]
    expected = [
        (
            key,
            time,
            max(
                (
                    s
                    for k, s, e, deleted in versions
                    if k == key and deleted == 0 and e and time and s <= time <= e
                ),
                default=None,
            ),
        )
        for key, time in events
    ]
    history_df = create_df(
        spark,
        "key string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg int",
        versions,
    )
    joined_df = join_as_of(
        create_df(spark, "key string, time timestamp_ntz", events),
        history_df,
        "key",
        "time",
        many_versions=many_versions,
    )
    assert_same_rows(joined_df.select("key", "time", "effective_from"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    df = spark.range(40_000).selectExpr("id", "string(nullif(id % 20000, 0)) as key")
    keys_df = df.filter("id % 10 = 0")
    filtered_df = sifted(df, keys_df, "key")
    assert_same_rows(filtered_df.filter("id % 10 = 0"), keys_df)
    assert filtered_df.count() < 4_100
    assert sifted(df, keys_df.limit(0), "key").isEmpty()
