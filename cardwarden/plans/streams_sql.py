"""DuckDB reference queries for the output of the ``streams`` jobs once all input has been processed."""

from cardwarden.plans.loads_sql import SCD2_APPLY_SNAPSHOTS
from cardwarden.plans.rules_sql import CITY_HOPS_ELAPSED
from cardwarden.plans.shared_sql import (
    HITS,
    NEW_BLACKLIST_ENTRIES,
    TRANSACTIONS_WITH_OWNER,
    IS_SUCCESSFUL_DEBIT,
)

STREAM_TERMINAL_HISTORY = SCD2_APPLY_SNAPSHOTS
STREAM_CITY_HOPS = CITY_HOPS_ELAPSED

STREAM_FIRST_DELIVERIES = """
select *, count(*) over (partition by transaction_id) as deliveries
from transaction_feed where transaction_id is not null
qualify row_number() over (partition by transaction_id order by feed_date, file_name, line_no) = 1
"""

STREAM_DOCUMENT_ALERTS = f"""
with {HITS} select trans_id, event_code, event_dt, passport, fio, phone from hits where event_code <= 3
"""

STREAM_BLACKLIST_ALERTS = f"""
with recursive {TRANSACTIONS_WITH_OWNER}, {NEW_BLACKLIST_ENTRIES}
select trans_id, trans_date as event_dt, client_id, passport_num as passport, entry_dt
from owned join merged_blacklist using (passport_num) where trans_date::date >= entry_dt
"""

STREAM_AMOUNT_PROBING = f"""
with {HITS} select trans_id, card_num, client_id, event_dt, amt from hits where event_code = 5
"""

STREAM_TERMINAL_REJECT_WINDOWS = """
with windowed as (
    select terminal, oper_result,
        time_bucket(interval 20 minute, trans_date) - to_minutes(unnest([0, 20, 40])) as window_start
    from card_transactions where terminal is not null and feed_date - trans_date::date <= 3
)
select terminal, window_start, count(*) as transactions, count(*) filter (oper_result = 'REJECT') as rejects
from windowed group by all having rejects >= 3
"""

STREAM_CARD_SESSIONS = f"""
with marked as (
    select *,
        trans_date > lag(trans_date) over (partition by card_num order by trans_date) + interval 20 minute as opens
    from card_transactions where card_num is not null and trans_date is not null
),
numbered as (select *, count(*) filter (opens) over (partition by card_num order by trans_date) as n from marked)
select card_num, min(trans_date) as session_start, max(trans_date) as session_end, count(*) as transactions,
    count(*) filter (oper_result = 'REJECT') as rejects, coalesce(sum(amt) filter ({IS_SUCCESSFUL_DEBIT}), 0)::decimal(26, 2) as spent
from numbered group by card_num, n
"""
