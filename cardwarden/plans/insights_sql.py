"""DuckDB reference queries for the plans in ``insights``."""

from cardwarden.plans.shared_sql import (
    FIRST_HOPS,
    HITS,
    ACTIVE_TERMINALS,
    MOVES,
    NEW_BLACKLIST_ENTRIES,
    TRANSACTIONS_WITH_OWNER,
    VISITS,
    merged_history,
)

FRAUD_DAILY_SUMMARY = f"""
with {HITS},
dated as (
    select *, event_dt::date as day, min(event_dt::date) over (partition by event_code, client_id) as first_day
    from hits
)
select day, event_code, count(*) as hits, count(distinct client_id) as clients,
    count(distinct client_id) filter (day = first_day) as new_clients,
    coalesce(sum(amt) filter (oper_result = 'SUCCESS'), 0)::decimal(26, 2) as successful_amt
from dated group by all
"""

FRAUD_CLIENT_RANKING = f"""
with {HITS},
suspects as (
    select client_id, count(distinct event_code)::int as rules, count(*) as hits, count(distinct card_num) as cards,
        min(event_dt) as first_event_dt, max(event_dt) as last_event_dt
    from hits group by client_id
)
select client_id, (row_number() over (order by rules desc, hits desc, client_id))::int as "position",
    * exclude (client_id)
from suspects qualify "position" <= 100
"""

FIRST_HIT_PER_CLIENT = f"with {HITS} select passport, fio, phone, min(event_dt) as event_dt from hits group by all"

FRAUD_RULE_OVERLAP = f"""
with {HITS},
by_transaction as (select list(event_code) as codes from hits group by trans_id),
by_client as (select list(distinct event_code) as codes from hits group by client_id),
pairs as (
    select a::int as code_a, b::int as code_b,
        (select count(*) from by_transaction where list_has_all(codes, [a, b])) as shared_transactions,
        (select count(*) from by_client where list_has_all(codes, [a, b])) as shared_clients,
        (select count(*) from by_client where list_has_any(codes, [a, b])) as either
    from range(1, 6) x(a) join range(1, 6) y(b) on a < b
)
select * exclude (either), if(either = 0, 0, shared_clients / either) as client_jaccard from pairs
"""

FRAUD_EXPOSURE_ROLLUP = f"""
with {HITS},
traffic as (
    select *, trans_id in (select trans_id from hits) as is_flagged
    from card_transactions left join in_service on terminal = terminal_id
)
select case grouping(terminal_city, terminal_type) when 0 then 'city_type' when 1 then 'city' else 'total' end as level,
    terminal_city, terminal_type, count(*) as transactions, count(*) filter (is_flagged) as flagged,
    flagged / nullif(transactions, 0) as flagged_share,
    coalesce(sum(amt) filter (is_flagged and oper_result = 'SUCCESS'), 0)::decimal(26, 2) as flagged_amt
from traffic group by rollup (terminal_city, terminal_type)
"""

FRAUD_RULE_PRECISION = f"""
with {HITS},
counts as (
    select code::int as event_code, count(trans_id) as hits, count(*) filter (is_fraud in (0, 1)) as reviewed_hits,
        count(*) filter (is_fraud = 1) as confirmed_hits
    from range(1, 6) codes(code) left join hits on code = event_code left join fraud_labels using (trans_id)
    group by code
),
frauds as (select * from fraud_labels semi join card_transactions using (trans_id) where is_fraud = 1)
select *, confirmed_hits / nullif(reviewed_hits, 0) as rule_precision,
    confirmed_hits / (select nullif(count(*), 0) from frauds) as rule_recall
from counts
"""

RULE_BLIND_SPOTS = f"""
with {TRANSACTIONS_WITH_OWNER}, {ACTIVE_TERMINALS}
select feed_date,
    case when c.card_num is null then 'no_card' when a.account_num is null then 'no_account'
        when client_id is null then 'no_client' when trans_date is null then 'no_time'
        when terminal_id is null then 'no_terminal' else 'covered' end as reason,
    count(*) as transactions, coalesce(sum(amt), 0)::decimal(26, 2) as total_amt
from card_transactions t
left join cards c on t.card_num = c.card_num left join accounts a on c.account_num = a.account_num
left join clients on client = client_id left join in_service on terminal = terminal_id
group by all
"""

BACKDATED_BLACKLIST_HITS = f"""
with recursive {TRANSACTIONS_WITH_OWNER}, {NEW_BLACKLIST_ENTRIES}
select trans_id, trans_date, amt, client_id, passport_num, entry_dt, listed_on
from owned join new_entries using (passport_num) where trans_date::date >= entry_dt
"""

_FIRST_HOPS = f"""{VISITS}, {MOVES}
    select passport_num as passport, from_fio as fio, from_phone as phone, trans_date from moves where {FIRST_HOPS}"""

TERMINAL_CHANGE_IMPACT = f"""
with recursive {merged_history()},
earlier as (with {_FIRST_HOPS}),
later as (with terminal_history as (select * from merged_history), {_FIRST_HOPS})
select coalesce(a.passport, b.passport) as passport, coalesce(a.fio, b.fio) as fio, coalesce(a.phone, b.phone) as phone,
    case when a.trans_date is null then 'appeared'
        when b.trans_date is null then 'vanished' else 'shifted' end as effect,
    a.trans_date as event_dt_before, b.trans_date as event_dt_after
from earlier a full join later b
    on a.passport is not distinct from b.passport and a.fio = b.fio and a.phone is not distinct from b.phone
where a.trans_date is distinct from b.trans_date
"""

CITY_HOP_THRESHOLD_SWEEP = f"""
with {VISITS}, {MOVES}
select limit_minutes, count(trans_id) as hops, count(distinct passport_num) as passports,
    count(*) filter (gap // 1000000 % 86400 < 7200) as hour_test_hops
from unnest([5, 15, 30, 60, 120, 360, 1440]) limits(limit_minutes)
left join moves on passport_num is not null and gap <= limit_minutes * 60e6
group by limit_minutes
"""
