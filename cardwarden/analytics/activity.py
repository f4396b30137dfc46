"""Card and account activity metrics. Transactions are pre-aggregated per card before joining to card owners."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from cardwarden.fraud.bank import materialize_card_owners
from cardwarden.functions.banking import (
    OPERATION_TYPES,
    sum_amount,
    rejected,
    is_successful_debit,
    is_successful,
)
from cardwarden.functions.columns import total, union_all
from cardwarden.functions.predicates import all_not_null
from cardwarden.functions.times import to_date
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.versions import current_rows
from cardwarden.operators.windows import with_rolling_sums
from cardwarden.schemas import ACCOUNTS, CLIENTS, TRANSACTIONS, TableSource

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)


def add_velocity_features(transactions: DataFrame) -> DataFrame:
    """Return timestamped card transactions with rolling 1h and 24h metrics per card, current timestamp included."""
    measures = {
        "count_1h": (lit(1), _HOUR),
        "rejects_1h": (rejected().cast("int"), _HOUR),
        "count_24h": (lit(1), _DAY),
        "spent_24h": (when(is_successful_debit(), col("amt")), _DAY),
    }
    features = with_rolling_sums(
        transactions, "card_num", "trans_date", measures, row_id="trans_id"
    )
    return features.withColumn("spent_24h", col("spent_24h").cast("decimal(26,2)"))


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Find successful payments and withdrawals duplicated under different IDs, with the amount overcharged."""
    charge_key = ("card_num", "trans_date", "terminal", "oper_type", "amt")
    return (
        transactions.filter(
            is_successful_debit() & all_not_null("card_num", "trans_date", "amt")
        )
        .groupBy(*charge_key)
        .agg(
            F.min("trans_id").alias("first_trans_id"),
            count("*").alias("charges"),
            sum_amount().alias("taken"),
        )
        .filter(col("charges") > 1)
        .withColumn("excess_amt", (col("taken") - col("amt")).cast("decimal(26,2)"))
        .drop("taken")
    )


def compute_daily_turnover(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute inflow, outflow, running net and an expired-agreement flag per account and day."""
    per_card = (
        transactions.filter(
            all_not_null("trans_date", "amt")
            & is_successful()
            & col("oper_type").isin(*OPERATION_TYPES)
        )
        .groupBy("card_num", to_date("trans_date").alias("day"))
        .agg(
            sum_amount(where=~is_successful_debit()).alias("inflow"),
            sum_amount(where=is_successful_debit()).alias("outflow"),
        )
    )
    running_window = Window.partitionBy("account_num").orderBy("day")
    return (
        per_card.join(owners, "card_num")
        .groupBy("account_num", "account_valid_to", "day")
        .agg(
            sum_amount("inflow").alias("inflow"), sum_amount("outflow").alias("outflow")
        )
        .withColumn(
            "running_net",
            F.sum(col("inflow") - col("outflow"))
            .over(running_window)
            .cast("decimal(38,2)"),
        )
        .withColumn(
            "expired", coalesce(col("day") >= col("account_valid_to"), lit(False))
        )
        .drop("account_valid_to")
    )


def find_expiring_documents(
    tables: TableSource, today: date, notice_period: timedelta
) -> DataFrame:
    """Find passports and account agreements expiring within ``notice_period`` after ``today``, with usage to date."""
    clients = current_rows(tables.read(CLIENTS))
    accounts = current_rows(tables.read(ACCOUNTS)).withColumnsRenamed(
        {"client": "client_id", "valid_to": "account_valid_to"}
    )
    per_card = (
        tables.read(TRANSACTIONS)
        .groupBy("card_num")
        .agg(
            count("*").alias("transactions"),
            F.max("trans_date").alias("last_trans_date"),
        )
    )
    passport, account = (
        struct(
            lit(doc_type).alias("document"),
            col(f"{doc_type}_num").alias("document_num"),
            col(f"{doc_type}_valid_to").alias("expires_on"),
        )
        for doc_type in ("passport", "account")
    )
    # Start from the dimension rows so that documents with no transactions are included.
    dfs = [
        clients.select("client_id", passport.alias("paper")),
        lookup_join(accounts, clients, "client_id", "left_semi").select(
            "client_id", account.alias("paper")
        ),
        per_card.join(materialize_card_owners(tables), "card_num").withColumn(
            "paper", explode(array(passport, account))
        ),
    ]
    return (
        union_all(dfs)
        .filter(col("paper.expires_on").between(today + _DAY, today + notice_period))
        .groupBy(
            "client_id", "paper.document", "paper.document_num", "paper.expires_on"
        )
        .agg(
            total("transactions").alias("transactions"),
            F.max("last_trans_date").alias("last_trans_date"),
        )
    )
