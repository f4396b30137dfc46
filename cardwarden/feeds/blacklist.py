"""Blacklist feed: insert-only ingestion of new passports from cumulative month-to-date lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    trunc,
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
from cardwarden.functions.columns import union_all, add_missing_columns
from cardwarden.operators.admission import find_batches_with_unmet_dependencies
from cardwarden.operators.constraints import ColumnRules
from cardwarden.operators.joins import lookup_join, filter_new_keys
from cardwarden.operators.sequences import top_n_per_key
from cardwarden.schemas import BLACKLIST, TableSource
from cardwarden.scratch import materialize
from cardwarden.sources.landing import FeedFiles
from cardwarden.sources.workbooks import parse_cell_date, read_workbooks

# Maximum length of a passport number.
RULES = ColumnRules(lengths={"passport_num": 11})


def scan(files: FeedFiles) -> DataFrame:
    """Read blacklist workbooks. ``bad_date`` distinguishes an unparseable date cell from an empty one."""
    return (
        read_workbooks(files, ("passport", "date"), allow_others=True)
        .withColumns(
            {
                "passport_num": col("passport")["text"],
                "entry_dt": parse_cell_date("date"),
            }
        )
        .withColumn("bad_date", isnotnull("date") & isnull("entry_dt"))
        .select("file_name", "is_header", "passport_num", "entry_dt", "bad_date")
    )


def admit(delivery: Delivery, stored: TableSource) -> Admission:
    """Accept or reject each file atomically, as if files were loaded sequentially in date and name order.

    A file is rejected if it has an invalid value, or duplicates of a passport not yet stored at that point
    in the load order. The output rows are the new passports, each with its first accepted file and date.
    """
    df = add_missing_columns(delivery.rows, {"bad_date": lit(False)})
    reason = coalesce(RULES.first_fault(), when(col("bad_date"), "type"))
    invalid_files = get_first_reason_per_file(df.withColumn("reason", reason))
    entries = materialize(
        lookup_join(
            filter_new_keys(df, stored.read(BLACKLIST), "passport_num"),
            invalid_files,
            FILE_KEY,
            "left_anti",
        )
        .groupBy(*FILE_KEY, "passport_num")
        .agg(
            F.min("entry_dt").alias("entry_dt"), (count("*") > 1).alias("listed_twice")
        )
    )
    batch_keys = entries.select(
        col("passport_num").alias("key"), file_batch_key(), "listed_twice"
    )
    files_with_duplicates = find_batches_with_unmet_dependencies(
        batch_keys.filter("listed_twice"), batch_keys
    ).select("batch.*")
    inserts = top_n_per_key(
        lookup_join(entries, files_with_duplicates, FILE_KEY, "left_anti"),
        ["passport_num"],
        FILE_KEY,
    )
    rejected_files = union_all(
        [invalid_files, files_with_duplicates.withColumn("reason", lit("repeat"))]
    )
    return Admission(
        inserts.select("passport_num", "entry_dt", *FILE_KEY),
        file_verdicts(delivery, rejected_files),
    )


def find_ignored_corrections(listed: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find passports whose date changed or that were removed from their monthly list. The merge ignores both."""
    passports = (
        listed.filter(isnotnull("passport_num"))
        .groupBy("passport_num")
        .agg(
            F.min("entry_dt").alias("earliest_dt"),
            F.max("entry_dt").alias("latest_dt"),
            F.max("feed_date").alias("last_listed"),
        )
        .withColumn("month", trunc("last_listed", "month"))
    )
    latest_list_dates = listed.groupBy(trunc("feed_date", "month").alias("month")).agg(
        F.max("feed_date").alias("last_list")
    )
    return (
        lookup_join(
            passports.join(blacklist, "passport_num", "left"),
            latest_list_dates,
            "month",
        )
        .select(
            "passport_num",
            col("entry_dt").alias("stored_dt"),
            least("earliest_dt", "entry_dt").alias("earliest_dt"),
            greatest("latest_dt", "entry_dt").alias("latest_dt"),
            "last_listed",
            (col("last_listed") < col("last_list")).alias("dropped"),
        )
        .filter((col("earliest_dt") < col("latest_dt")) | col("dropped"))
    )
