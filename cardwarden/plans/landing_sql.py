"""DuckDB reference queries for the plans in ``landing`` that do not depend on file contents."""

_FEEDS = "unnest(['transactions', 'terminals', 'blacklist']) feeds(feed)"


def _routed_files_cte(table: str) -> str:
    return f"""
routed as (
    select *,
        case when file_name glob 'transactions_*.txt' then 'transactions'
            when file_name glob 'terminals_*.xlsx' then 'terminals'
            when file_name glob 'passport_blacklist_*.xlsx' then 'blacklist' end as feed,
        regexp_extract(file_name, '^(transactions|terminals|passport_blacklist)_([0-9]{{8}})', 2) as digits,
        if(feed is null or digits like '%0000', null, try_strptime(digits, '%d%m%Y')::date) as feed_date
    from {table}
)"""


ROUTE_FEED_FILES = f"""
with {_routed_files_cte("landing_files")}
select file_name, feed, feed_date from routed where feed is not null
"""

PENDING_FEED_FILES = f"""
with {_routed_files_cte("landing_files")},
statuses as (
    select file_name, feed, feed_date,
        case when feed is null then 'ignored' when feed_date is null then 'undated'
            when file_name in (select file_name from load_ledger) then 'archived' else 'pending' end as status
    from routed
)
select *, if(status = 'pending', row_number() over in_order, null) as load_order
from statuses window in_order as (partition by feed, status order by feed_date, file_name)
"""

COUNT_LOADED_FILES = f"""
with {_routed_files_cte("load_ledger")}
select run_ts, count(*) as files, count(*) filter (feed = 'transactions') as transaction_files,
    count(*) filter (feed = 'terminals') as terminal_files, count(*) filter (feed = 'blacklist') as blacklist_files
from routed group by run_ts
"""

LOAD_AUDIT_FRESHNESS = f"""
with {_routed_files_cte("load_ledger")},
audits as (
    select runs.run_ts, feeds.feed as table_name, coalesce(max(r.run_ts), timestamp '1900-01-01') as last_update
    from (select distinct run_ts from load_ledger) runs
    join {_FEEDS} on true
    left join (select distinct run_ts, feed from routed) r on r.feed = feeds.feed and r.run_ts <= runs.run_ts
    group by all
)
select *, (run_ts::date - last_update::date)::int as stale_days from audits
"""

MISSING_FEED_DAYS = f"""
with {_routed_files_cte("load_ledger")},
calendar as (
    select unnest(generate_series(min(feed_date), max(feed_date), interval 1 day))::date as feed_date from routed
),
expected as (select feed, feed_date from calendar join {_FEEDS} on true)
select feed, feed_date,
    (select max(r.feed_date) from routed r where r.feed = e.feed and r.feed_date < e.feed_date) as last_delivered
from expected e anti join routed using (feed, feed_date)
"""
