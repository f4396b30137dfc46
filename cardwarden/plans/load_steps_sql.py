"""DuckDB SQL equivalents of the queries in ``load_steps``."""

from cardwarden.plans.shared_sql import (
    HISTORY_COLUMNS,
    OPEN_END,
    TYPED_LINES,
    merged_history,
    terminal_changes,
)
from cardwarden.plans.terminals_sql import TERMINAL_SNAPSHOT_DIFF


def _snapshot_diff_sql(change_type: str, prefix: str) -> str:
    return f"""
    select feed_date::timestamp as snapshot_time, terminal_id, {prefix}_type as terminal_type,
        {prefix}_city as terminal_city, {prefix}_address as terminal_address
    from ({TERMINAL_SNAPSHOT_DIFF}) where change_type = '{change_type}'
    """


def _merge_change_type_sql(change_type: str) -> str:
    history_ctes = merged_history(terminal_changes(f"'{change_type}'"))
    return f"with recursive {history_ctes} select {HISTORY_COLUMNS} from merged_history"


PROJECT_RENAME = """
select transaction_id as trans_id, transaction_date as trans_date, card_num, oper_type, amount as amt,
    oper_result, terminal
from transaction_feed
"""

PARSE_DECIMAL_COMMA = (
    f"with {TYPED_LINES} select file_name, line_no, amount, amt from typed_lines"
)
PARSE_TIMESTAMP = f"with {TYPED_LINES} select file_name, line_no, transaction_date, trans_date from typed_lines"

CAST_TO_SCHEMA = f"""
with {TYPED_LINES}
select trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, feed_date from typed_lines
"""

STAMP_LOAD_TIME = """
select feed_date, file_name, count(*) as data_rows, timestamp '2024-03-03 02:00:00' as run_ts
from transaction_feed group by all
"""

APPLY_DEFAULTS = """
select *, timestamp '2024-03-03 02:00:00' as effective_from, '2999-12-31 23:59:59' as effective_to, 0 as deleted_flg
from terminal_feed
"""

UNSEEN_KEYS = """
select feed_date, file_name, passport_num, entry_dt
from blacklist_feed anti join passport_blacklist using (passport_num) where passport_num is not null
"""

DIFF_NEW = _snapshot_diff_sql("new", "new")
DIFF_CHANGED = _snapshot_diff_sql("changed", "new")
DIFF_DELETED = _snapshot_diff_sql("deleted", "old")

MATERIALIZE_CHANGES = (
    f"with recursive {terminal_changes()} select * from terminal_changes"
)

VERSIONS_TO_CLOSE = f"""
with recursive {terminal_changes()}
select terminal_id, effective_from, min(snapshot_time) as superseded_at
from terminal_history join terminal_changes using (terminal_id)
where effective_to = {OPEN_END} and change_type <> 'new' group by all
"""

CLOSING_TIME = """
select terminal_id, effective_from, date_trunc('second', effective_from) - interval 1 second as previous_end
from terminal_history
"""

SCD2_INSERT = _merge_change_type_sql("new")
SCD2_UPDATE = _merge_change_type_sql("changed")
SCD2_DELETE = _merge_change_type_sql("deleted")
