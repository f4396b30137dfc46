"""DuckDB SQL equivalents of the queries in ``rule_steps``."""

from cardwarden.plans.rules_sql import PREVIOUS_EVENTS
from cardwarden.plans.shared_sql import (
    HITS,
    ACTIVE_TERMINALS,
    IS_CURRENT,
    TRANSACTIONS_WITH_OWNER,
    IS_SUCCESSFUL_DEBIT,
)

CURRENT_ROWS = f"select card_num, account_num from bank_cards where {IS_CURRENT}"

ROWS_VALID_AT = """
select card_num, account_num from bank_cards
where deleted_flg = 0 and effective_from <= '2024-02-22 02:00:00' and effective_to >= '2024-02-22 02:00:00'
"""

FULL_NAME = "select client_id, concat_ws(' ', last_name, first_name, patronymic) as fio from bank_clients"

JOIN_TERMINAL = f"""
with {ACTIVE_TERMINALS}
select trans_id, terminal, terminal_type, terminal_city from card_transactions join in_service on terminal = terminal_id
"""

JOIN_BLACKLIST = f"""
with {TRANSACTIONS_WITH_OWNER}
select trans_id, trans_date, client_id, passport_num, entry_dt
from owned join passport_blacklist using (passport_num) where trans_date::date >= entry_dt
"""

ON_OR_AFTER_DATE = f"""
with {TRANSACTIONS_WITH_OWNER}
select trans_id, trans_date::date >= passport_valid_to as passport_expired,
    trans_date::date >= account_valid_to as account_expired
from owned
"""

TAG_LITERALS = f"with {HITS} select trans_id, event_code, event_type from hits where event_code <= 3"
FILTER_VALUES = f"select * from card_transactions where {IS_SUCCESSFUL_DEBIT}"
FILTER_NULLS = "select * from card_transactions except select * from card_transactions where columns(*) is not null"

STRICTLY_DECREASING = f"""
select trans_id, prev_amt_3, prev_amt_2, prev_amt_1, amt
from ({PREVIOUS_EVENTS}) join card_transactions using (trans_id)
where amt < prev_amt_1 and prev_amt_1 < prev_amt_2 and prev_amt_2 < prev_amt_3
"""

EVENT_GAP = f"""
select trans_id, (epoch_us(trans_date) - epoch_us(prev_trans_date_1)) // 1000000 as gap_seconds
from ({PREVIOUS_EVENTS}) where prev_trans_date_1 is not null
"""

GAP_HOUR_PART = f"""
select (gap_seconds // 3600 % 24)::int as hour_part, count(*) as gaps, count(*) filter (gap_seconds >= 86400) as wrapped
from ({EVENT_GAP}) group by all
"""

GAP_MINUTE_PART = f"""
select (gap_seconds // 60 % 60)::int as minute_part, count(*) as gaps, count(*) filter (gap_seconds >= 3600) as wrapped
from ({EVENT_GAP}) group by all
"""

ANY_DIFFERS = f"""
with {ACTIVE_TERMINALS},
compared as (
    select feed_date, terminal_id, [f.terminal_type, f.terminal_city, f.terminal_address] as listed,
        [s.terminal_type, s.terminal_city, s.terminal_address] as held
    from terminal_feed f join in_service s using (terminal_id)
)
select feed_date, terminal_id, (listed[1] <> held[1] or listed[2] <> held[2] or listed[3] <> held[3]) is true as seen
from compared where listed is distinct from held
"""
