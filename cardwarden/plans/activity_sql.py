"""DuckDB reference queries for the exact (non-approximate) plans in ``activity``."""

from cardwarden.plans.shared_sql import TRANSACTIONS_WITH_OWNER, IS_SUCCESSFUL_DEBIT

CARD_VELOCITY = f"""
select trans_id, count(*) over last_hour as count_1h,
    count(*) filter (oper_result = 'REJECT') over last_hour as rejects_1h, count(*) over last_day as count_24h,
    coalesce(sum(amt) filter ({IS_SUCCESSFUL_DEBIT}) over last_day, 0)::decimal(26, 2) as spent_24h
from card_transactions where card_num is not null and trans_date is not null
window last_hour as (partition by card_num order by trans_date range interval 1 hour preceding),
    last_day as (partition by card_num order by trans_date range interval 24 hour preceding)
"""

ACCOUNT_DAILY_TURNOVER = f"""
with {TRANSACTIONS_WITH_OWNER},
days as (
    select account_num, account_valid_to, trans_date::date as day,
        sum(if(oper_type = 'DEPOSIT', amt, 0))::decimal(26, 2) as inflow,
        sum(if(oper_type = 'DEPOSIT', 0, amt))::decimal(26, 2) as outflow
    from owned
    where trans_date is not null and amt is not null and oper_result = 'SUCCESS'
        and oper_type in ('PAYMENT', 'DEPOSIT', 'WITHDRAW')
    group by all
)
select account_num, day, inflow, outflow,
    sum(inflow - outflow) over (partition by account_num order by day) as running_net,
    coalesce(day >= account_valid_to, false) as expired
from days
"""

DOUBLE_CHARGES = f"""
select card_num, trans_date, terminal, oper_type, amt, min(trans_id) as first_trans_id, count(*) as charges,
    ((charges - 1) * amt)::decimal(26, 2) as excess_amt
from card_transactions where {IS_SUCCESSFUL_DEBIT} and card_num is not null and trans_date is not null and amt is not null
group by card_num, trans_date, terminal, oper_type, amt having charges > 1
"""

EXPIRING_DOCUMENTS = f"""
with {TRANSACTIONS_WITH_OWNER},
documents as (
    select client_id, 'passport' as document, c.passport_num as document_num, c.passport_valid_to as expires_on,
        trans_id, trans_date
    from clients c left join owned using (client_id)
    union all
    select client, 'account', account_num, valid_to, trans_id, trans_date
    from accounts left join owned using (account_num) where client in (select client_id from clients)
)
select client_id, document, document_num, expires_on,
    count(trans_id) as transactions, max(trans_date) as last_trans_date
from documents where expires_on - date '2024-02-22' between 1 and 30 group by all
"""
