"""Spark SQL views over the warehouse tables."""

from __future__ import annotations

from datetime import datetime

from cardwarden.schemas import TERMINAL_FIELDS, TERMINALS
from cardwarden.warehouse.store import TableStore

TERMINALS_IN_SERVICE = "terminals_in_service"


def register_sql_views(store: TableStore, present: datetime | None = None) -> None:
    """Give the session a view of every table, and ``terminals_in_service``. All of them follow later loads.

    That view has the undeleted terminal versions that cover the ``present``, by default the time of each query.
    """
    store.create_views()
    if TERMINALS.name in store.tables():
        as_of_expr = (
            f"timestamp_ntz '{present.isoformat()}'" if present else "localtimestamp()"
        )
        store.spark.sql(f"""
            create or replace temporary view {TERMINALS_IN_SERVICE} as
            select {", ".join(TERMINAL_FIELDS)} from {TERMINALS.name}
            where deleted_flg = 0 and {as_of_expr} between effective_from and effective_to
            """)
