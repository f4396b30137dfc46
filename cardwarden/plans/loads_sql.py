"""DuckDB SQL equivalents of the queries in ``loads``."""

from cardwarden.plans.shared_sql import (
    APPENDED,
    HISTORY_COLUMNS,
    VALIDATED_LINES,
    NEW_BLACKLIST_ENTRIES,
    OPEN_END,
    VALID_SNAPSHOTS,
    TYPED_LINES,
    merged_history,
)

STAGE_TRANSACTIONS = f"""
with {TYPED_LINES}
select file_name, line_no, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, malformed
from typed_lines
"""

APPEND_TRANSACTIONS = f"with recursive {APPENDED} select * from appended"

QUARANTINE_TRANSACTIONS = f"""
with {VALIDATED_LINES}
select file_name, line_no, feed_date, transaction_id,
    coalesce(fault, if(row_number() over same_id > 1, 'repeat', null)) as reason
from judged_lines window same_id as (partition by trans_id, fault order by feed_date, file_name, line_no)
qualify reason is not null
"""

RECONCILE_TRANSACTION_LOAD = f"""
with recursive {APPENDED},
totals as (
    select l.feed_date, l.file_name, a.file_name is not null as accepted, count(*) as line_count,
        count(distinct trans_id) as distinct_ids, coalesce(sum(amt), 0)::decimal(26, 2) as delivered_amt
    from judged_lines l left join accepted_files a on l.feed_date = a.feed_date and l.file_name = a.file_name
    group by all
)
select *, if(accepted, line_count, 0) as loaded_rows, if(accepted, delivered_amt, 0)::decimal(26, 2) as loaded_amt
from totals
"""

SCD2_APPLY_SNAPSHOTS = (
    f"with recursive {merged_history()} select {HISTORY_COLUMNS} from merged_history"
)

REBUILD_TERMINAL_HISTORY = f"""
with {VALID_SNAPSHOTS},
states as (
    select ids.terminal_id, s.feed_date,
        if(f.terminal_id is null, null, [terminal_type, terminal_city, terminal_address]) as listed
    from (select distinct terminal_id from terminal_feed) ids join sound_snapshots s on true
    left join terminal_feed f on f.terminal_id = ids.terminal_id and f.feed_date = s.feed_date
),
changes as (
    select *, lag(listed) over (partition by terminal_id order by feed_date) as earlier
    from states qualify listed is distinct from earlier
),
rebuilt as (
    select terminal_id, coalesce(listed, earlier) as held, held[1] as terminal_type, held[2] as terminal_city,
        held[3] as terminal_address, feed_date::timestamp as effective_from, (listed is null)::int as deleted_flg,
        coalesce(lead(feed_date) over in_order - interval 1 second, {OPEN_END}) as effective_to
    from changes window in_order as (partition by terminal_id order by feed_date)
)
select {HISTORY_COLUMNS} from rebuilt
"""

MERGE_BLACKLIST = (
    f"with recursive {NEW_BLACKLIST_ENTRIES} select * from merged_blacklist"
)
