"""Transaction feed: append parsed lines to the fact table, enforcing its primary key and card foreign key."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cardwarden.feeds.delivery import (
    FILE_KEY,
    Admission,
    Delivery,
    file_batch_key,
    file_verdicts,
    get_first_reason_per_file,
)
from cardwarden.functions.banking import OPERATION_RESULTS, OPERATION_TYPES, sum_amount
from cardwarden.functions.columns import any_of, first_matching_label, union_all
from cardwarden.functions.parsing import parse_amount, parse_integer, parse_timestamp
from cardwarden.operators.admission import find_conflicting_batches
from cardwarden.operators.constraints import ColumnRules
from cardwarden.operators.joins import prune_stored_ids, lookup_join, with_exists_flag
from cardwarden.schemas import CARDS, TRANSACTION_FIELDS, TRANSACTIONS, TableSource
from cardwarden.scratch import materialize
from cardwarden.sources.delimited import read_delimited
from cardwarden.sources.landing import FeedFiles

# Types, maximum lengths and allowed values for the fact table columns.
RULES = ColumnRules(
    parsers={
        "transaction_id": parse_integer,
        "transaction_date": parse_timestamp,
        "amount": parse_amount,
    },
    lengths={"card_num": 19, "oper_type": 10, "oper_result": 7, "terminal": 5},
    domains={"oper_type": OPERATION_TYPES, "oper_result": OPERATION_RESULTS},
)
# Source-to-target mapping for the fields that are renamed in the fact table.
COLUMN_MAPPING = {
    "transaction_id": "trans_id",
    "transaction_date": "trans_date",
    "amount": "amt",
}


def scan(files: FeedFiles) -> DataFrame:
    """Read the seven transaction columns as strings, regardless of column order in each file."""
    return read_delimited(files, TRANSACTION_FIELDS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed ``trans_id``, ``trans_date`` and ``amt``, setting ``malformed`` if a non-null value fails to parse."""
    parsed_lines = lines.withColumns(
        {
            target: RULES.parsers[source](source)
            for source, target in COLUMN_MAPPING.items()
        }
    )
    is_malformed = any_of(
        isnotnull(source) & isnull(target) for source, target in COLUMN_MAPPING.items()
    )
    return parsed_lines.withColumn("malformed", is_malformed)


def validate_values(lines: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` and add a rejection ``reason`` to lines that fail row-level validation."""
    value_errors = (
        first_matching_label({"type": col("malformed")}),
        replace(RULES, parsers={}).first_fault(),
    )
    return parse_lines(lines).withColumn(
        "reason", coalesce(*value_errors, when(isnull("trans_id"), "null_id"))
    )


def staged(lines: DataFrame) -> DataFrame:
    """Apply ``validate_values`` and drop the raw and helper columns that the load no longer needs."""
    return validate_values(lines).drop(*COLUMN_MAPPING, "malformed")


def admit(delivery: Delivery, stored: TableSource) -> Admission:
    """Accept or reject each file atomically, as if files were loaded sequentially in date and name order.

    A file is rejected if it has an invalid line, or an ID that also occurs in the same file, the fact table
    or an earlier accepted file. A rejected file does not reserve its IDs, so a corrected version can be loaded.

    Lines are parsed only once: ``staged`` is applied here unless the delivery's rows are already staged.
    """
    lines = (
        materialize(staged(delivery.rows))
        if "transaction_id" in delivery.rows.columns
        else delivery.rows
    )
    errors = (
        _validate_keys(lines, stored)
        .filter(isnotnull("reason"))
        .select(*FILE_KEY, "reason")
        .distinct()
    )
    duplicate_keys = (
        lookup_join(lines, _find_duplicate_ids(lines), "trans_id", "left_semi")
        .groupBy(*FILE_KEY, col("trans_id").alias("key"))
        .agg(when(count("*") > 1, "repeat").alias("reason"))
    )
    check_results = materialize(union_all([errors, duplicate_keys]))
    invalid_files = (
        check_results.filter(isnotnull("reason")).select(*FILE_KEY).distinct()
    )
    conflict_candidates = lookup_join(
        check_results, invalid_files, FILE_KEY, "left_anti"
    ).select("key", file_batch_key())
    conflicting_files = find_conflicting_batches(conflict_candidates).select(
        "batch.*", lit("stored").alias("reason")
    )
    rejected_files = materialize(
        get_first_reason_per_file(union_all([check_results, conflicting_files]))
    )
    accepted_lines = lookup_join(lines, rejected_files, FILE_KEY, "left_anti")
    return Admission(
        TRANSACTIONS.conform(accepted_lines), file_verdicts(delivery, rejected_files)
    )


def validate_lines(lines: DataFrame, stored: TableSource) -> DataFrame:
    """Parse each line and add a rejection ``reason`` if it is invalid, independently of the rest of its file.

    Among otherwise valid lines with the same ID, only the first by date, file and ``line_no`` is accepted.
    """
    validated_lines = materialize(
        _validate_keys(materialize(validate_values(lines)), stored)
    )
    valid_lines = validated_lines.filter(isnull("reason"))
    position = struct(*FILE_KEY, "line_no")
    first_occurrences = (
        lookup_join(
            valid_lines, _find_duplicate_ids(valid_lines), "trans_id", "left_semi"
        )
        .groupBy("trans_id")
        .agg(F.min(position).alias("first_line"))
    )
    return (
        lookup_join(validated_lines, materialize(first_occurrences), "trans_id", "left")
        .withColumn(
            "reason", coalesce("reason", when(position > col("first_line"), "repeat"))
        )
        .drop("first_line")
    )


def compute_control_totals(lines: DataFrame, file_results: DataFrame) -> DataFrame:
    """Reconcile each file's delivered row count and amount with those loaded into the fact table."""
    delivered_totals = (
        parse_lines(lines)
        .groupBy(*FILE_KEY, "trans_id")
        .agg(count("*").alias("lines"), F.sum("amt").alias("amt"))
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            count("trans_id").alias("distinct_ids"),
            sum_amount().alias("delivered_amt"),
        )
    )
    is_accepted = isnull("reason")
    return lookup_join(delivered_totals, file_results, FILE_KEY).select(
        *FILE_KEY,
        is_accepted.alias("accepted"),
        "line_count",
        "distinct_ids",
        "delivered_amt",
        when(is_accepted, col("line_count")).otherwise(0).alias("loaded_rows"),
        when(is_accepted, col("delivered_amt")).otherwise(0).alias("loaded_amt"),
    )


def diff_transactions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``outcome`` (added, removed, changed, unchanged) and both amounts per ``trans_id`` in either input."""
    payload = struct(
        *(
            name
            for name in TRANSACTIONS.columns
            if name not in ("trans_id", "feed_date")
        )
    )
    old, new = col("old"), col("new")
    change_type = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull(), "unchanged": old == new},
        "changed",
    )
    return (
        old_df.select("trans_id", payload.alias("old"))
        .join(new_df.select("trans_id", payload.alias("new")), "trans_id", "full")
        .select(
            "trans_id",
            change_type.alias("outcome"),
            old["amt"].alias("old_amt"),
            new["amt"].alias("new_amt"),
        )
    )


def _validate_keys(lines: DataFrame, stored: TableSource) -> DataFrame:
    """Set ``reason`` on lines that passed ``validate_values`` but have an unknown card or an already stored ID."""
    flagged_lines = with_exists_flag(
        lines, stored.read(CARDS), "card_num", "card_known", salt_by="trans_id"
    )
    flagged_lines = with_exists_flag(
        flagged_lines,
        prune_stored_ids(stored.read(TRANSACTIONS), lines, "trans_id"),
        "trans_id",
        "id_stored",
    )
    is_unknown_card = isnotnull("card_num") & ~col("card_known")
    key_error = first_matching_label(
        {"unknown_card": is_unknown_card, "stored": col("id_stored")}
    )
    return flagged_lines.withColumn("reason", coalesce("reason", key_error)).drop(
        "card_known", "id_stored"
    )


def _find_duplicate_ids(lines: DataFrame) -> DataFrame:
    return lines.groupBy("trans_id").count().filter(col("count") > 1)
