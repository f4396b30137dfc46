"""Approximate transaction metrics using mergeable sketches, so only fixed-size summaries are shuffled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cardwarden.fraud.bank import join_current_location
from cardwarden.functions.predicates import all_not_null, isin_strings
from cardwarden.functions.times import to_date

# 2^14 HyperLogLog registers give a standard error of 0.8%. This KLL size gives a rank error of 0.01%.
_HLL_LOG_SIZE = 14
_KLL_SIZE = 32768


def estimate_active_cards(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct cards per city. The 7-day estimate merges the daily sketches."""
    daily_sketches = (
        join_current_location(
            transactions.filter(all_not_null("card_num", "trans_date")), history, "left"
        ).groupBy("terminal_city", to_date("trans_date").alias("day"))
        # Hash the card number first because the HLL sketch ignores empty strings.
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg(xxhash64("card_num"), _HLL_LOG_SIZE).alias("cards"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy("terminal_city", date_add("day", "days_later").alias("day"))
        .agg(
            F.max(when(is_same_day, col("transactions"))).alias("transactions"),
            F.max(when(is_same_day, hll_sketch_estimate("cards"))).alias("cards_day"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("cards_7d"),
        )
        .filter(all_not_null("transactions"))
        .withColumn("cards_day", least("cards_day", "transactions"))
        .withColumn("cards_7d", greatest("cards_7d", "cards_day"))
    )


def estimate_amount_quantiles(
    transactions: DataFrame, quantiles: Mapping[str, float], fan_in: int = 1024
) -> DataFrame:
    """Estimate the named amount quantiles per operation type and result. Each estimate is an observed amount.

    The sketch stores integer cents, as ``percentile_approx`` would lose float precision on the largest amounts.
    A sketch can reach 0.7 MB and there are few groups, so aggregation has two stages: the first merges sketches
    from at most ``fan_in`` input partitions per task, and the second merges those partial results per group.
    """
    cents = (col("amt") * 100).cast("bigint")

    def estimate_quantile(probability: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("cents", lit(probability)).cast(
            "decimal(18,0)"
        )
        return (quantile_cents / 100).cast("decimal(16,2)")

    return (
        transactions.filter(all_not_null("amt"))
        .withColumn("bundle", floor(spark_partition_id() / fan_in))
        .groupBy("oper_type", "oper_result", "bundle")
        .agg(
            count("*").alias("transactions"),
            kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("cents"),
        )
        .groupBy("oper_type", "oper_result")
        .agg(
            F.sum("transactions").alias("transactions"),
            kll_merge_agg_bigint("cents", _KLL_SIZE).alias("cents"),
        )
        .withColumns(
            {
                name: estimate_quantile(probability)
                for name, probability in quantiles.items()
            }
        )
        .drop("cents")
    )


def find_heavy_hitters(
    transactions: DataFrame, key_columns: Mapping[str, str], min_share: float
) -> DataFrame:
    """Find values whose share of a key column exceeds ``min_share``. ``key_columns`` maps key types to columns.

    The first pass collects ``2 / min_share`` candidates per column, with no false negatives. The second
    pass counts only those candidates, so the long tail of infrequent values is never shuffled.
    """
    candidates = transactions.freqItems(
        list(key_columns.values()), min_share / 2
    ).first()
    key_structs = [
        struct(
            when(all_not_null(column), key_type).alias("key_type"),
            when(
                isin_strings(column, candidates[f"{column}_freqItems"]), col(column)
            ).alias("key_value"),
        )
        for key_type, column in key_columns.items()
    ]
    return (
        transactions.select(inline(array(*key_structs)))
        .filter(all_not_null("key_type"))
        .groupBy("key_type", "key_value")
        .agg(count("*").alias("estimated_count"))
        .withColumn(
            "total_rows", F.sum("estimated_count").over(Window.partitionBy("key_type"))
        )
        .filter(
            all_not_null("key_value")
            & (col("estimated_count") > min_share * col("total_rows"))
        )
    )
