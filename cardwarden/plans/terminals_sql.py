"""DuckDB reference queries for the ``terminals`` jobs."""

from cardwarden.plans.shared_sql import (
    HISTORY_COLUMNS,
    ACTIVE_TERMINALS,
    IS_CURRENT,
    OPEN_END,
)

_VERSION_WINDOW = "(partition by terminal_id order by effective_from)"

CURRENT_TERMINALS = f"with {ACTIVE_TERMINALS} select * exclude (effective_to, deleted_flg) from in_service"

TERMINALS_VALID_AT = """
select * exclude (effective_to, deleted_flg) from terminal_history
where deleted_flg = 0 and effective_from <= '2024-02-01' and effective_to >= '2024-02-01'
"""

CHECK_TERMINAL_HISTORY = f"""
with chained as (
    select *, lead(effective_from) over {_VERSION_WINDOW} as next_start,
        count(*) filter ({IS_CURRENT}) over (partition by terminal_id order by effective_from desc) as current_from_here
    from terminal_history
),
problems as (
    select terminal_id, effective_from, unnest([
        if(effective_to is null, 'null_end', null),
        if(effective_to < effective_from, 'inverted', null),
        if(next_start <= effective_to, 'overlap', null),
        if(next_start >= effective_to + interval 2 second, 'gap', null),
        if(next_start is null and effective_to <> {OPEN_END}, 'not_open', null),
        if({IS_CURRENT} and current_from_here > 1, 'extra_current', null)]) as problem
    from chained
)
select * from problems where problem is not null
"""

REPAIR_TERMINAL_HISTORY = f"""
with lasting as (
    select * from terminal_history
    qualify coalesce(lead(effective_from) over {_VERSION_WINDOW} >= effective_from + interval 2 second, true)
),
repaired as (
    select * replace (coalesce(
        date_trunc('second', lead(effective_from) over {_VERSION_WINDOW}) - interval 1 second, {OPEN_END}) as effective_to)
    from lasting
)
select {HISTORY_COLUMNS} from repaired
"""

TERMINAL_CHANGE_LOG = " union all ".join(
    f"""
    select terminal_id, effective_from as changed_at, '{column}' as column_name,
        lag({column}::varchar) over {_VERSION_WINDOW} as old_value, {column}::varchar as new_value
    from terminal_history qualify row_number() over {_VERSION_WINDOW} > 1 and old_value is distinct from new_value
    """
    for column in ("terminal_type", "terminal_city", "terminal_address", "deleted_flg")
)

TERMINAL_FLEET_DAILY = """
with serving as (
    select closes::date as day, terminal_city, terminal_type
    from generate_series(timestamp '2024-01-01 23:59:59', timestamp '2024-02-21 23:59:59', interval 1 day) days(closes)
    join terminal_history on deleted_flg = 0 and closes between effective_from and effective_to
    qualify effective_from = max(effective_from) over (partition by closes, terminal_id)
)
select day, terminal_city, count(*) as terminals, count(*) filter (terminal_type = 'ATM') as atm_terminals,
    count(*) filter (terminal_type = 'POS') as pos_terminals
from serving group by all
"""

TERMINAL_SNAPSHOT_DIFF = f"""
with {ACTIVE_TERMINALS},
stored as (select * from in_service join (select distinct feed_date from terminal_feed) on true),
listed as (select distinct * exclude (file_name) from terminal_feed where terminal_id is not null)
select feed_date, terminal_id,
    case when s.terminal_id is null then 'new'
        when l.terminal_id is null then 'deleted' else 'changed' end as change_type,
    s.terminal_type as old_type, s.terminal_city as old_city, s.terminal_address as old_address,
    l.terminal_type as new_type, l.terminal_city as new_city, l.terminal_address as new_address
from stored s full join listed l using (feed_date, terminal_id)
where change_type <> 'changed' or old_type <> new_type or old_city <> new_city or old_address <> new_address
"""

JOIN_TERMINAL_AS_OF = f"""
with {ACTIVE_TERMINALS}
select trans_id, terminal, v.effective_from as version_from, v.terminal_type as type_then,
    v.terminal_city as city_then, v.terminal_address as address_then, s.terminal_city as city_now
from card_transactions
left join terminal_history v
    on terminal = v.terminal_id and v.deleted_flg = 0 and trans_date between v.effective_from and v.effective_to
left join in_service s on terminal = s.terminal_id
qualify row_number() over (partition by trans_id order by v.effective_from desc) = 1
"""
