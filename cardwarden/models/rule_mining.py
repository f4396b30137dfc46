"""Mine short, interpretable rules for confirmed fraud that the five fixed rules miss.

Conditions are derived from quantiles of the training data, and a candidate rule is a conjunction of a few of them.
One scan aggregates the transactions into *cells*, one per combination of satisfied conditions. Rules are then
selected by sequential covering: pick the sufficiently precise rule with the highest gain, remove the cells it
matches, and repeat until no rule meets the precision threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from cardwarden.fraud.insights import verdicts
from cardwarden.functions.columns import all_of, total
from cardwarden.functions.times import moment
from cardwarden.operators.skew import get_shuffle_partitions
from cardwarden.scratch import materialize

# A rule is a sorted tuple of condition indices.
Rule = tuple[int, ...]

_SPLIT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
_FLAGS_PER_WORD = 32
_COUNT_COLUMNS = (
    "alerts",
    "train_verdicts",
    "train_frauds",
    "holdout_verdicts",
    "holdout_frauds",
)


def discover_rules(
    features: DataFrame,
    hits: DataFrame,
    labels: DataFrame,
    cutoff: datetime,
    conditions: Sequence[str] | None = None,
    max_conditions: int = 3,
    min_precision: float = 0.6,
) -> DataFrame:
    """Learn an ordered rule list from labelled rows before ``cutoff`` and evaluate each rule on the rest.

    ``rule`` is a SQL predicate on the features. Counts exclude transactions covered by ``hits`` or by an
    earlier rule. ``alerts`` includes unlabelled transactions, so it shows the review workload a rule adds.
    Pass ``conditions`` to use predefined conditions instead of learning them.
    """
    unflagged_df = features.join(hits.select("trans_id"), "trans_id", "left_anti").join(
        verdicts(labels), "trans_id", "left"
    )
    unflagged_df = materialize(unflagged_df)
    in_training = col("trans_date") < moment(cutoff)
    if conditions is None:
        columns = features.drop("trans_id", "trans_date").columns
        conditions = learn_conditions(
            unflagged_df.filter(in_training & isnotnull("is_fraud")), columns
        )
    cells_df = materialize(_cells(unflagged_df, conditions, in_training))

    rules = []
    uncovered_df = cells_df.filter(col("train_verdicts") > 0)
    fraud_counts, label_counts = _count_candidate_matches(uncovered_df, max_conditions)
    while best_rule := _select_best_rule(fraud_counts, label_counts, min_precision):
        rules.append(best_rule)
        covered_frauds, covered_labels = _count_candidate_matches(
            uncovered_df.filter(_matches(best_rule)), max_conditions
        )
        fraud_counts = fraud_counts - covered_frauds
        label_counts = label_counts - covered_labels
        uncovered_df = uncovered_df.filter(~_matches(best_rule))

    predicates = [" and ".join(conditions[index] for index in rule) for rule in rules]
    position = coalesce(
        *(when(_matches(rule), n) for n, rule in enumerate(rules, 1)),
        lit(None).cast("int"),
    )
    return (
        cells_df.groupBy(position.alias("position"))
        .agg(*(total(name).alias(name) for name in _COUNT_COLUMNS))
        .filter(isnotnull("position"))
        .select(
            "position",
            element_at(lit(predicates).cast("array<string>"), col("position")).alias(
                "rule"
            ),
            *_COUNT_COLUMNS,
            try_divide("train_frauds", "train_verdicts").alias("train_precision"),
            try_divide("holdout_frauds", "holdout_verdicts").alias("holdout_precision"),
            try_divide(
                "holdout_frauds", cells_df.agg(F.sum("holdout_frauds")).scalar()
            ).alias("holdout_recall"),
        )
    )


def learn_conditions(labelled_df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Build SQL conditions: both values of binary columns, and ``>=``/``<=`` at fraud-row quantiles for the rest."""

    def summarize_column(name: str) -> Column:
        thresholds = percentile_approx(
            when(col("is_fraud") == 1, col(name)), _SPLIT_QUANTILES
        )
        return struct(
            bool_and(col(name).isin(0, 1)), F.min(name), F.max(name), thresholds
        )

    conditions = []
    for name, (is_binary, min_value, max_value, thresholds) in zip(
        columns, labelled_df.agg(*map(summarize_column, columns)).first(), strict=True
    ):
        if is_binary:
            conditions += [f"{name} = 1", f"{name} = 0"]
            continue
        thresholds = sorted(set(thresholds or ()))
        conditions += [
            f"{name} >= {threshold!r}".removesuffix(".0")
            for threshold in thresholds
            if threshold > min_value
        ]
        conditions += [
            f"{name} <= {threshold!r}".removesuffix(".0")
            for threshold in reversed(thresholds)
            if threshold < max_value
        ]
    return conditions


def _cells(
    transactions: DataFrame, conditions: Sequence[str], in_training: Column
) -> DataFrame:
    """Group rows by a bitmask of satisfied conditions, so the ``met`` array is built only once per cell."""
    bitmasks = {"word_0": lit(0)}
    matched_indices = []
    for index, condition in enumerate(conditions):
        mask_col, bit = f"word_{index // _FLAGS_PER_WORD}", lit(
            1 << index % _FLAGS_PER_WORD
        ).cast("bigint")
        bitmasks[mask_col] = (
            when(expr(condition), bit)
            .otherwise(0)
            .bitwiseOR(bitmasks.get(mask_col, lit(0)))
        )
        matched_indices.append(when(col(mask_col).bitwiseAND(bit) != 0, index))
    aggregates = [count("*").alias("alerts")]
    for split, in_split in (("train", in_training), ("holdout", ~in_training)):
        label = when(in_split, col("is_fraud"))
        aggregates += [
            count(label).alias(f"{split}_verdicts"),
            total(label).alias(f"{split}_frauds"),
        ]
    cells_df = transactions.groupBy(
        *(mask.alias(mask_col) for mask_col, mask in bitmasks.items())
    ).agg(*aggregates)
    return cells_df.select(
        array_compact(array(*matched_indices).cast("array<int>")).alias("met"),
        *_COUNT_COLUMNS,
    )


def _count_candidate_matches(
    cells_df: DataFrame, max_conditions: int
) -> tuple[Counter[Rule], Counter[Rule]]:
    """Count the frauds and labelled rows that each candidate rule matches in the training set.

    The number of candidates is bounded by the conditions, not the data volume. Each cell is exploded into the
    candidates it satisfies, and shorter candidates are padded by repeating their last condition.
    """
    condition_cols = [f"condition_{n}" for n in range(max_conditions)]
    candidates_df = cells_df.repartition(get_shuffle_partitions(cells_df))
    for n, condition_col in enumerate(condition_cols):
        candidates_df = candidates_df.withColumn(condition_col, explode("met"))
        if n:
            is_padded = (
                col(condition_cols[n - 1]) == col(condition_cols[n - 2])
                if n > 1
                else lit(False)
            )
            index_diff = col(condition_col) - col(condition_cols[n - 1])
            candidates_df = candidates_df.filter(
                (index_diff == 0) | ((index_diff > 0) & ~is_padded)
            )
    totals = (
        candidates_df.groupBy(*condition_cols)
        .agg(F.sum("train_frauds"), F.sum("train_verdicts"))
        .toArrow()
    )
    fraud_counts, label_counts = Counter(), Counter()
    for *indices, fraud_count, label_count in zip(
        *totals.to_pydict().values(), strict=True
    ):
        rule = tuple(sorted(set(indices)))
        fraud_counts[rule], label_counts[rule] = fraud_count, label_count
    return fraud_counts, label_counts


def _select_best_rule(
    fraud_counts: Counter[Rule], label_counts: Counter[Rule], min_precision: float
) -> Rule | None:
    """Return the highest-gain candidate whose precision lower bound is at least ``min_precision``, if any."""
    eligible_rules = (
        rule
        for rule in fraud_counts
        if _wilson_lower_bound(fraud_counts[rule], label_counts[rule]) >= min_precision
    )
    return min(
        eligible_rules,
        key=lambda rule: (
            min_precision * label_counts[rule] - fraud_counts[rule],
            len(rule),
            rule,
        ),
        default=None,
    )


def _matches(rule: Rule) -> Column:
    return all_of(array_contains("met", index) for index in rule)


def _wilson_lower_bound(successes: int, trials: int, z: float = 1.645) -> float:
    """Return the lower bound of the Wilson interval, which stops rules with few labels from qualifying by chance."""
    margin = z * sqrt(successes / trials * (trials - successes) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
