"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cardwarden.analytics.sketches import estimate_amount_quantiles
from cardwarden.plans.shared_sql import ACTIVE_TERMINALS
from tests.support.results import as_rows, assert_same_rows, parametrize_plans, run_sql


@parametrize_plans("approx_active_cards")
def test_distinct_card_estimates_are_within_three_percent(data_dir, result):
    exact_rows = run_sql(
        data_dir,
        f"""with {ACTIVE_TERMINALS},
        uses as (
            select terminal_city as city, trans_date::date as day, card_num
            from card_transactions left join in_service on terminal = terminal_id
            where card_num is not null and trans_date is not null),
        days as (select city, day, count(*) as uses, count(distinct card_num) as cards from uses group by all)
        select *, (select count(distinct card_num) from uses u
            where u.city is not distinct from d.city and d.day - u.day between 0 and 6) as weekly from days d""",
    )
    estimates = {row[:2]: row for row in as_rows(result)}
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["city"], expected["day"]]
        assert estimate.transactions == expected["uses"]
        assert estimate[3:] == pytest.approx(
            (expected["cards"], expected["weekly"]), rel=0.03, abs=1
        )


@parametrize_plans("approx_amount_quantiles")
def test_quantiles_are_observed_amounts_within_rank_tolerance(data_dir, result):
    groups = run_sql(
        data_dir,
        """select oper_type, oper_result, list(amt order by amt) as amounts
        from card_transactions where amt is not null group by all""",
    )
    estimates = {row[:2]: row[2:] for row in as_rows(result)}
    assert len(estimates) == len(groups)
    for oper_type, result, amounts in (group.values() for group in groups):
        count, *values = estimates[oper_type, result]
        assert count == len(amounts)
        for probability, value in zip((0.5, 0.9, 0.99, 0.999), values, strict=True):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.0005 * count + 1 for rank in ranks
            )


@pytest.mark.parametrize("partitions", [16, 200])
def test_quantiles_stay_accurate_after_sketch_compaction(spark, partitions):
    amounts_df = spark.range(0, 2_000_000, numPartitions=partitions).selectExpr(
        "'' as oper_type", "'' as oper_result", "cast(id as decimal(16,2)) as amt"
    )
    estimate = estimate_amount_quantiles(
        amounts_df, {"median": 0.5, "top": 0.999}, fan_in=16
    ).first()
    assert (estimate.median, estimate.top) == pytest.approx(
        (1_000_000, 1_998_000), abs=1000
    )


@parametrize_plans("approx_heavy_hitters")
def test_heavy_hitters_match_exact_values_above_frequency_threshold(data_dir, result):
    exact_sql = """
        with keys as (unpivot (select card_num as card, terminal from card_transactions) on card, terminal)
        select name, value, count(*) as uses, sum(count(*)) over (partition by name) as total
        from keys group by name, value qualify uses > 0.002 * total"""
    assert_same_rows(result, run_sql(data_dir, exact_sql))
