"""DuckDB SQL equivalents of the queries in ``quality``."""

from cardwarden.plans.rules_sql import CITY_HOPS_ELAPSED
from cardwarden.plans.shared_sql import IS_CURRENT, TYPED_LINES
from cardwarden.schemas import TRANSACTION_FIELDS


def _invalid_values_sql(*checks: tuple[str, str, str]) -> str:
    sources = {"transaction_feed": "typed_lines"}
    return f"with {TYPED_LINES}" + " union all ".join(f"""
        select '{table}' as table_name, file_name, '{column}' as column_name,
            {column} as bad_value, count(*) as row_count
        from {sources.get(table, table)} where {column} is not null and {invalid_condition} group by all
        """ for table, column, invalid_condition in checks)


CHECK_DOMAIN = _invalid_values_sql(
    (
        "transaction_feed",
        "oper_type",
        "oper_type not in ('PAYMENT', 'DEPOSIT', 'WITHDRAW')",
    ),
    ("transaction_feed", "oper_result", "oper_result not in ('SUCCESS', 'REJECT')"),
    ("terminal_feed", "terminal_type", "terminal_type not in ('ATM', 'POS')"),
)

CHECK_TYPES = _invalid_values_sql(
    ("transaction_feed", "transaction_id", "trans_id is null"),
    ("transaction_feed", "transaction_date", "trans_date is null"),
    ("transaction_feed", "amount", "amt is null"),
    ("transaction_feed", "card_num", "length(card_num) > 19"),
    ("transaction_feed", "oper_type", "length(oper_type) > 10"),
    ("transaction_feed", "oper_result", "length(oper_result) > 7"),
    ("transaction_feed", "terminal", "length(terminal) > 5"),
    ("terminal_feed", "terminal_id", "length(terminal_id) > 5"),
    ("terminal_feed", "terminal_type", "length(terminal_type) > 3"),
    ("terminal_feed", "terminal_city", "length(terminal_city) > 128"),
    ("terminal_feed", "terminal_address", "length(terminal_address) > 128"),
    ("blacklist_feed", "passport_num", "length(passport_num) > 11"),
)

CHECK_KEY = """
with keys as (
    select 'transaction_feed' as table_name, 'all' as scope, transaction_id as key_value from transaction_feed
    union all select 'terminal_feed', feed_date::varchar, terminal_id from terminal_feed
    union all select 'blacklist_feed', file_name, passport_num from blacklist_feed
)
select *, if(key_value is null, 'null', 'repeated') as problem, count(*) as row_count
from keys group by table_name, scope, key_value having key_value is null or count(*) > 1
union all
select *, 'stored', count(*) from keys
where table_name = 'transaction_feed' and key_value in (select trans_id::varchar from card_transactions)
group by all
"""

CHECK_REFERENCE = " union all ".join(
    f"""
    select '{child}' as table_name, '{column}' as column_name, c.{column} as missing_value, count(*) as row_count
    from {child} c anti join {parent} p on c.{column} = p.{key} where c.{column} is not null group by all
    """
    for child, column, parent, key in (
        ("bank_accounts", "client", "bank_clients", "client_id"),
        ("bank_cards", "account_num", "bank_accounts", "account_num"),
        ("card_transactions", "card_num", "bank_cards", "card_num"),
        ("card_transactions", "terminal", "terminal_history", "terminal_id"),
        ("transaction_feed", "card_num", "bank_cards", "card_num"),
        ("transaction_feed", "terminal", "terminal_history", "terminal_id"),
    )
)

FEED_COLUMN_PROFILE = " union all ".join(f"""
    select feed_date, '{column}' as column_name, count(*) as row_count, count(*) - count({column}) as null_count,
        count(distinct {column}) as distinct_count,
        min(length({column}))::int as min_length, max(length({column}))::int as max_length
    from transaction_feed group by feed_date
    """ for column in TRANSACTION_FIELDS)

FEED_LATENESS = """
with delays as (
    select trans_date::date as day, (feed_date - day)::int as days_late
    from card_transactions where trans_date is not null
)
select distinct day, days_late, count(*) over (partition by day, days_late) as transactions,
    cume_dist() over (partition by day order by days_late) as arrived_share
from delays
"""

BLACKLIST_FEED_CONFLICTS = """
with passports as (
    select passport_num, b.entry_dt as stored_dt, least(min(f.entry_dt), b.entry_dt) as earliest_dt,
        greatest(max(f.entry_dt), b.entry_dt) as latest_dt, max(feed_date) as last_listed
    from blacklist_feed f left join passport_blacklist b using (passport_num)
    where passport_num is not null group by passport_num, b.entry_dt
),
marked as (
    select *, exists (
        select 1 from blacklist_feed where feed_date > last_listed and feed_date <= last_day(last_listed)) as dropped
    from passports
)
select * from marked where dropped or earliest_dt < latest_dt
"""

BLACKLIST_NEAR_MISSES = f"""
with misspelled as (
    select passport_num, regexp_replace(passport_num, '[^0-9]', '', 'g') as digits,
        if(length(digits) = 10, digits[:4] || ' ' || digits[5:], null) as intended
    from (select passport_num from passport_blacklist union select passport_num from blacklist_feed)
    where passport_num not similar to '[0-9]{{4}} [0-9]{{6}}'
        and passport_num not in (select passport_num from bank_clients where passport_num is not null and {IS_CURRENT})
)
select passport_num, intended,
    (select count(*) from bank_clients c where c.passport_num = intended and {IS_CURRENT}) as clients
from misspelled
"""

CITY_SPELLING_VARIANTS = f"""
with spellings as (
    select terminal_city, replace(trim(regexp_replace(trim(lower(terminal_city)), '^г[.]', '')), 'ё', 'е') as city,
        count(*) as versions, count(*) filter ({IS_CURRENT}) as current_versions
    from terminal_history where terminal_city is not null group by terminal_city
),
within_a_city as (
    select from_city, to_city from ({CITY_HOPS_ELAPSED})
    join spellings a on a.terminal_city = from_city join spellings b on b.terminal_city = to_city
    where a.city = b.city
)
select terminal_city,
    first(terminal_city) over (partition by city order by versions desc, terminal_city) as usual_spelling,
    versions, current_versions,
    (select count(*) from within_a_city where terminal_city in (from_city, to_city)) as false_hops
from spellings qualify terminal_city <> usual_spelling
"""
