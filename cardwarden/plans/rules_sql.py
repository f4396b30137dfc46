"""DuckDB SQL equivalents of the queries in ``rules``."""

from cardwarden.plans.shared_sql import (
    APPENDED,
    ATTEMPTS,
    ELAPSED_HITS,
    HITS,
    MOVES,
    NEW_BLACKLIST_ENTRIES,
    TRANSACTIONS_WITH_OWNER,
    IS_SUCCESSFUL_DEBIT,
    VISITS,
    merged_history,
)

_HIT_COLUMNS = "event_dt, passport, fio, phone, event_code, event_type"
_HOPS_WITHIN_HOUR = """
select trans_id, previous_trans_id, passport_num as passport, trans_date as event_dt, from_city,
    terminal_city as to_city, gap // 1000000 as gap_seconds
from moves where passport_num is not null and gap <= 3600e6
"""

UNION_RULE_HITS = f"with {HITS} select {_HIT_COLUMNS} from hits"
FRAUD_HITS_ELAPSED = f"with {ELAPSED_HITS} select {_HIT_COLUMNS} from hits"
FRAUD_BLACKLISTED_PASSPORT = f"{UNION_RULE_HITS} where event_code = 1"
FRAUD_EXPIRED_PASSPORT = f"{UNION_RULE_HITS} where event_code = 2"
FRAUD_EXPIRED_ACCOUNT = f"{UNION_RULE_HITS} where event_code = 3"
FRAUD_CITY_HOP = f"{UNION_RULE_HITS} where event_code = 4"
FRAUD_AMOUNT_PROBING = f"{UNION_RULE_HITS} where event_code = 5"

FRAUD_REPORT = (
    f"select *, timestamp '2024-02-22 02:00:00' as report_dt from ({UNION_RULE_HITS})"
)

FRAUD_HIT_DETAILS = f"""
with {HITS}
select trans_id, event_code, event_dt, client_id, account_num, card_num, terminal, amt, oper_result from hits
"""


def _report_run_sql(run_date: str, transaction_filter: str) -> str:
    return f"""(
    with card_transactions as (select * from all_transactions where {transaction_filter}), {HITS}
    select {_HIT_COLUMNS}, timestamp '{run_date}' as report_dt from hits
)"""


ACCUMULATE_REPORT = f"""
with all_transactions as (select * from card_transactions),
runs as (
    {_report_run_sql("2024-01-15", "feed_date < '2024-01-15'")}
    union all {_report_run_sql("2024-02-01", "feed_date < '2024-02-01'")}
    union all {_report_run_sql("2024-02-22", "true")}
)
select * from runs qualify report_dt = min(report_dt) over (partition by {_HIT_COLUMNS})
"""

_RUNS_BEFORE_AND_AFTER_LOADS = f"""
with recursive {APPENDED}, {NEW_BLACKLIST_ENTRIES}, {merged_history()},
all_transactions as (select * from card_transactions union all select * from appended),
runs as (
    select *, 1 as run from ({UNION_RULE_HITS})
    union all
    select *, 2 from (
        with card_transactions as (select * from all_transactions),
        terminal_history as (select * from merged_history),
        passport_blacklist as (select * from merged_blacklist), {HITS}
        select {_HIT_COLUMNS} from hits
    )
)"""

UNREPORTED_HITS = f"{_RUNS_BEFORE_AND_AFTER_LOADS} select {_HIT_COLUMNS} from runs qualify min(run) over (partition by {_HIT_COLUMNS}) = 2"
OUTDATED_HITS = f"{_RUNS_BEFORE_AND_AFTER_LOADS} select {_HIT_COLUMNS} from runs qualify max(run) over (partition by {_HIT_COLUMNS}) = 1"

CITY_HOPS_ELAPSED = f"with {VISITS}, {MOVES} {_HOPS_WITHIN_HOUR}"

CITY_HOPS_AS_OF = f"""
with {TRANSACTIONS_WITH_OWNER},
visits as (
    select o.*, terminal_city from owned o join terminal_history
        on terminal = terminal_id and deleted_flg = 0 and trans_date between effective_from and effective_to
    qualify effective_from = max(effective_from) over (partition by trans_id)
), {MOVES} {_HOPS_WITHIN_HOUR}
"""

AMOUNT_PROBING_RUNS = f"""
with {TRANSACTIONS_WITH_OWNER}, {ATTEMPTS},
runs as (
    select *, max(n) filter ((is_lower_retry and gap <= 1200e6) is not true)
        over (partition by card_num order by n) as first_n
    from attempts
)
select r.trans_id, r.card_num, r.trans_date as event_dt, r.amt, r.n - r.first_n as rejects,
    a.trans_id as first_trans_id, a.amt as first_amt, a.trans_date as started_at
from (select * from runs where {IS_SUCCESSFUL_DEBIT} and n - first_n >= 3) r
join attempts a on a.card_num = r.card_num and a.n = r.first_n
"""

JOIN_OWNER = f"with {TRANSACTIONS_WITH_OWNER} select * exclude (feed_date) from owned"

NEXT_EVENT = f"""
with {VISITS},
pairs as (
    select trans_id, passport_num, trans_date, terminal_city, lead(trans_id) over holder as next_trans_id,
        lead(trans_date) over holder as next_trans_date, lead(terminal_city) over holder as next_city
    from visits window holder as (partition by passport_num order by trans_date, trans_id)
)
select *, (epoch_us(next_trans_date) - epoch_us(trans_date)) // 1000000 as gap_seconds,
    (gap_seconds // 3600 % 24)::int as gap_hour_part
from pairs
"""

_LAG_COLUMNS = ", ".join(
    f"lag({column}, {n}) over card as prev_{column}_{n}"
    for n in (1, 2, 3)
    for column in ("amt", "trans_date", "oper_result")
)

PREVIOUS_EVENTS = f"""
select trans_id, card_num, trans_date, {_LAG_COLUMNS},
    ((epoch_us(trans_date) - epoch_us(prev_trans_date_1)) // 60000000 % 60)::int as gap_minute_part
from card_transactions where card_num is not null and trans_date is not null
window card as (partition by card_num order by trans_date, trans_id)
"""
