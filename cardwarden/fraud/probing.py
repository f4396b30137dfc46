"""Detect amount probing: retrying a card with decreasing amounts until a transaction succeeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cardwarden.fraud.bank import HotSpots, build_timelines
from cardwarden.functions.banking import TIME_ORDER, rejected, is_successful_debit
from cardwarden.functions.columns import all_of
from cardwarden.functions.predicates import all_not_null, strictly_decreasing
from cardwarden.functions.times import gap, interval, minute_part
from cardwarden.operators.joins import sifted
from cardwarden.operators.sequences import with_running_sum
from cardwarden.operators.skew import should_avoid_shuffle
from cardwarden.operators.timelines import Timelines

# A probe requires three rejects, each followed by the next attempt within twenty minutes.
REJECTS = 3
RETRY_MINUTES = 20
COMPARED = ("amt", "trans_date", "oper_result")

GapPredicate = Callable[[Column], Column]


def passes_minute_test(length: Column) -> Column:
    """Apply the report's retry check, which uses only the gap's minute *field*, so 20:59 and 1:05:00 both pass."""
    return minute_part(length) <= RETRY_MINUTES


def within_retry_time(length: Column) -> Column:
    return length <= interval(timedelta(minutes=RETRY_MINUTES))


def build_card_timelines(
    transactions: DataFrame, hot: HotSpots | None = None
) -> Timelines:
    """Build per-card timelines of timestamped transactions, regardless of type or result."""
    hot = hot or HotSpots.of(transactions)
    return build_timelines(
        transactions.filter(all_not_null("card_num", "trans_date")), hot.cards, hot.days
    )


def add_previous_attempts(
    transactions: DataFrame, columns: Sequence[str] = COMPARED, depth: int = REJECTS
) -> DataFrame:
    """Return timestamped card transactions with lagged ``columns`` from the card's previous ``depth`` attempts."""
    return build_card_timelines(transactions).with_previous(columns, depth)


def is_successful_probe(gap_test: GapPredicate = passes_minute_test) -> Column:
    """Check for a successful payment or withdrawal directly after three rapid rejects with decreasing amounts."""
    return is_successful_debit() & _follows_rejects(REJECTS, gap_test)


def find_candidate_cards(
    transactions: DataFrame, gap_test: GapPredicate, hot: HotSpots | None = None
) -> DataFrame:
    """Return ``card_num``, not deduplicated, for cards whose rejects match the start of a probe.

    There are no false negatives: rejects that are consecutive among all attempts are also consecutive
    among the rejects alone, which are far fewer.
    """
    rejects = build_card_timelines(transactions.filter(rejected()), hot).keeping(
        "amt", "oper_result"
    )
    is_probe_start = _follows_rejects(REJECTS - 1, gap_test)
    return rejects.with_previous(COMPARED, REJECTS - 1, where=is_probe_start).select(
        "card_num"
    )


def of_suspect_cards(
    transactions: DataFrame, gap_test: GapPredicate = passes_minute_test
) -> DataFrame:
    """Prefilter large inputs without dropping any probe. Each card retains all of its transactions or none."""
    if not should_avoid_shuffle(transactions):
        return transactions
    return sifted(
        transactions, find_candidate_cards(transactions, gap_test), "card_num"
    )


def probed_successes(
    transactions: DataFrame, gap_test: GapPredicate = passes_minute_test
) -> DataFrame:
    return build_card_timelines(transactions).with_previous(
        COMPARED, REJECTS, where=is_successful_probe(gap_test)
    )


def find_probing_runs(transactions: DataFrame, min_rejects: int = REJECTS) -> DataFrame:
    """Find successful probes using actual elapsed time, with the length and start of each full run of rejects.

    Only retries are kept, which are few. A retry that does not follow another retry starts a run, so
    a running sum of the start flags gives the run ID (gaps and islands).
    """
    attempts = build_card_timelines(transactions)
    is_retry = _follows_rejects(1, within_retry_time)
    retries = attempts.with_previous(
        ("amt", "oper_result", *TIME_ORDER), depth=2, where=is_retry
    ).select(
        "card_num",
        *TIME_ORDER,
        "amt",
        is_successful_debit().alias("spent"),
        struct("prev_trans_date_1", "prev_trans_id_1", "prev_amt_1").alias("reject"),
        when(_follows_rejects(2, within_retry_time), 0).otherwise(1).alias("opens_run"),
    )
    return (
        with_running_sum(retries, "card_num", TIME_ORDER, col("opens_run"), "run")
        .groupBy("card_num", "run")
        .agg(
            F.count("*").alias("rejects"),
            F.min("reject").alias("first"),
            F.max(struct(*TIME_ORDER, "amt", "spent")).alias("last"),
        )
        .filter(col("last.spent") & (col("rejects") >= min_rejects))
        .select(
            "last.trans_id",
            "card_num",
            col("last.trans_date").alias("event_dt"),
            "last.amt",
            "rejects",
            col("first.prev_trans_id_1").alias("first_trans_id"),
            col("first.prev_amt_1").alias("first_amt"),
            col("first.prev_trans_date_1").alias("started_at"),
        )
    )


def _follows_rejects(count: int, gap_test: GapPredicate) -> Column:
    """Check that the previous ``count`` attempts were rejected, amounts decrease and each gap passes ``gap_test``."""

    def get_chronological_columns(column: str) -> list[str]:
        return [*(f"prev_{column}_{n}" for n in range(count, 0, -1)), column]

    return (
        all_of(
            rejected(result) for result in get_chronological_columns("oper_result")[:-1]
        )
        & strictly_decreasing(get_chronological_columns("amt"))
        & all_of(
            gap_test(gap(earlier, later))
            for earlier, later in pairwise(get_chronological_columns("trans_date"))
        )
    )
