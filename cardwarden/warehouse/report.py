"""The cumulative fraud report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from cardwarden.fraud.rules import to_report_rows
from cardwarden.functions.times import moment
from cardwarden.operators.joins import filter_new_rows
from cardwarden.schemas import FRAUD_REPORT
from cardwarden.warehouse.audit import append_audited
from cardwarden.warehouse.store import TableStore


def append_new_hits(
    store: TableStore, hits: DataFrame, run_time: datetime
) -> DataFrame:
    """Append hits that are not yet in the report, timestamped with ``run_time``, and return the written rows.

    The report is append-only, so ``report_dt`` records when a hit was first detected.
    """
    new_hits = filter_new_rows(to_report_rows(hits), store.read(FRAUD_REPORT))
    return append_audited(
        store,
        FRAUD_REPORT,
        new_hits.withColumn("report_dt", moment(run_time)),
        run_time,
    )
