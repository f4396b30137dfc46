import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, spark_partition_id

from cardwarden.functions.columns import union_all
from cardwarden.operators.sequences import with_next, with_previous, with_running_sum
from cardwarden.operators.skew import HotKeys
from cardwarden.operators.timelines import Timelines
from cardwarden.operators.windows import (
    merge_sessions,
    aggregate_partial_sessions,
    with_rolling_sums,
)
from tests.support.results import assert_same_rows
from tests.support.tables import create_df


def per_key_window():
    return Window.partitionBy("key").orderBy("time", "id")


def events(spark, count):
    rng = random.Random(count)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "b", "", None]),
            rng.randrange(5),
            n,
            rng.choice([n, None]),
        )
        for n in range(count)
    ]
    return create_df(spark, "key string, time int, id int, value int", rows)


@pytest.mark.parametrize(("count", "slices"), [(0, 4), (7, 16), (30, 16), (400, 7)])
def test_lag_and_lead_match_native_window_for_any_partition_size(
    spark, configure, count, slices
):
    configure(
        {
            "spark.sql.shuffle.partitions": slices,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = events(spark, count)
    lags = (lag("value", n).over(per_key_window()) for n in (1, 2, 3))
    assert_same_rows(
        with_previous(df, "key", ["time", "id"], ["value"], depth=3),
        df.select("*", *lags),
    )
    assert_same_rows(
        with_next(df, "key", ["time", "id"], ["id"]),
        df.select("*", lead("id").over(per_key_window())),
    )


@pytest.mark.parametrize(("count", "stretches_per_day"), [(0, 1), (30, 4), (400, 1)])
def test_timeline_lag_and_lead_match_native_window_across_bucket_boundaries(
    spark, count, stretches_per_day
):
    df = events(spark, count).withColumn(
        "time", expr("timestamp_ntz '1969-12-31' + time * interval 13 hours")
    )
    timelines = Timelines.of(
        df, HotKeys("key", {"hot": 4, "a": 2}), ["time", "id"], stretches_per_day
    )
    expected = df.select(
        "*",
        *(
            lag("value", n).over(per_key_window()).alias(f"prev_value_{n}")
            for n in (1, 2, 3)
        ),
    )
    assert_same_rows(timelines.with_previous(["value"], depth=3), expected)
    is_increase = col("prev_value_3") < col("value")
    assert_same_rows(
        timelines.with_previous(["value"], depth=3, where=is_increase),
        expected.filter(is_increase),
    )
    assert_same_rows(
        timelines.with_next(["id"]), df.select("*", lead("id").over(per_key_window()))
    )


def test_forked_timelines_are_isolated(spark):
    df = events(spark, 200).withColumn(
        "time", expr("timestamp_ntz '2024-01-01' + time * interval 13 hours")
    )
    forked = Timelines.of(df, HotKeys("key", {"hot": 4}), ["time", "id"]).forked(
        "step", [1, 2, 7]
    )
    filtered = replace(forked, rows=forked.rows.filter("id % step = 0")).keeping(
        "value"
    )
    expected_dfs = [
        df.filter(col("id") % step == 0).select(
            "key",
            lit(step).alias("step"),
            "time",
            "id",
            "value",
            lag("value").over(per_key_window()).alias("previous"),
        )
        for step in (1, 2, 7)
    ]
    assert_same_rows(filtered.with_previous(["value"]), union_all(expected_dfs))


def test_timelines_distribute_hot_and_null_keys_across_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', null) as key",
        "timestamp_ntz '2024-01-01' + id * interval 2 minutes as time",
    )
    lagged_df = Timelines.of(
        df, HotKeys.of(df, "key", "id"), ["time", "id"]
    ).with_previous(["id"])
    counts = [
        count
        for _, count in lagged_df.groupBy(spark_partition_id())
        .agg(F.count("prev_id_1"))
        .collect()
    ]
    assert sum(counts) == 39_998
    assert max(counts) < 16_000


def test_running_sum_accumulates_across_partitions(spark):
    df = events(spark, 300)
    summed_df = with_running_sum(df, "key", ["time", "id"], col("id"), "so_far")
    assert_same_rows(
        summed_df.select(*df.columns, "so_far"),
        df.select("*", F.sum("id").over(per_key_window())),
    )


def test_rows_with_same_key_and_time_are_distributed_across_partitions(spark):
    df = spark.range(40_000).withColumns({"key": lit("hot"), "time": lit(0)})
    counts_df = (
        with_previous(df, "key", ["time", "id"], ["id"])
        .groupBy(spark_partition_id())
        .agg(F.count("prev_id_1"))
    )
    counts = [count for _, count in counts_df.collect()]
    assert sum(counts) == 39_999
    assert max(counts) < 16_000


def generate_timestamped_rows():
    rng = random.Random(3)
    gaps = (0, 1e-6, 600, 1200, 1200.000001, 3600, 86400, 200_000)
    rows, time = [], datetime(1969, 12, 20)
    for _ in range(150):
        time += timedelta(seconds=rng.choice(gaps))
        rows.append((rng.choice("aab"), time, rng.choice([1, 5, None])))
    return rows


def test_rolling_sums_match_brute_force_for_hot_and_regular_keys(spark, monkeypatch):
    monkeypatch.setattr(HotKeys, "of", lambda *_: HotKeys("key", {"a": 2}))
    rows = generate_timestamped_rows()
    durations = {"hour": timedelta(hours=1), "days": timedelta(days=2, hours=1)}

    def sum_window(key, end, duration):
        return sum(
            value or 0
            for row_key, time, value in rows
            if row_key == key and end - duration <= time <= end
        )

    df = create_df(
        spark,
        "key string, time timestamp_ntz, value int",
        [*rows, (None, rows[0][1], 1), ("a", None, 1)],
    )
    measures = {name: (col("value"), duration) for name, duration in durations.items()}
    expected = [
        (*row, *(sum_window(*row[:2], duration) for duration in durations.values()))
        for row in rows
    ]
    assert_same_rows(
        with_rolling_sums(df, "key", "time", measures, row_id="time"), expected
    )


def test_sessions_match_sequential_sessionization(spark):
    rows = generate_timestamped_rows()
    session_gap = timedelta(minutes=20)
    expected = []
    for key, time in sorted(row[:2] for row in rows):
        if (
            expected
            and expected[-1][0] == key
            and time - expected[-1][2] <= session_gap
        ):
            expected[-1][2:] = time, expected[-1][3] + 1
        else:
            expected.append([key, time, time, 1])
    df = create_df(spark, "key string, time timestamp_ntz, value int", rows)
    partial_sessions_df = aggregate_partial_sessions(
        df, "key", "time", session_gap, {"rows": F.count("*")}
    )
    assert_same_rows(
        merge_sessions(partial_sessions_df, "key", session_gap, ["rows"]), expected
    )
