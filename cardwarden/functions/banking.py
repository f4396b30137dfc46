"""Banking constants and column expressions for operation codes, client names and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, hour, log1p, when

from cardwarden.functions.columns import ColumnOrName, as_column, total

# Allowed code values in the source feeds.
OPERATION_TYPES = ("PAYMENT", "DEPOSIT", "WITHDRAW")
OPERATION_RESULTS = ("SUCCESS", "REJECT")
TERMINAL_TYPES = ("ATM", "POS")

SPENDING_TYPES = ("PAYMENT", "WITHDRAW")
NIGHT_END_HOUR = 6
# Break timestamp ties by transaction id so that results do not depend on row order.
TIME_ORDER = ("trans_date", "trans_id")


def full_name() -> Column:
    """Concatenate a client's last name, first name and patronymic, skipping nulls."""
    return concat_ws(" ", "last_name", "first_name", "patronymic")


def is_successful() -> Column:
    return col("oper_result") == "SUCCESS"


def rejected(result: ColumnOrName = "oper_result") -> Column:
    return as_column(result) == "REJECT"


def is_successful_debit() -> Column:
    """Return whether the transaction is a successful payment or withdrawal."""
    return is_successful() & col("oper_type").isin(*SPENDING_TYPES)


def is_nighttime() -> Column:
    return hour("trans_date") < NIGHT_END_HOUR


def log_amount(amount: ColumnOrName = "amt") -> Column:
    return log1p(F.abs(as_column(amount).cast("double")))


def sum_amount(amount: ColumnOrName = "amt", where: Column | None = None) -> Column:
    """Sum the amounts of rows matching ``where``, returning 0 if there are none."""
    filtered_amount = (
        as_column(amount) if where is None else when(where, as_column(amount))
    )
    return total(filtered_amount).cast("decimal(26,2)")
