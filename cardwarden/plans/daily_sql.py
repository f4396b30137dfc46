"""DuckDB reference queries for the plans in ``daily`` that do not depend on file contents."""

from cardwarden.warehouse.bootstrap import DIMENSIONS

_SEEDED = """
seeded_accounts as (
    select * from bank_accounts where client is null or client in (select client_id from bank_clients)
),
seeded as (
    select 'clients' as table_name, client_id as key_value, null::varchar as parent_key from bank_clients
    union all select 'accounts', account_num, client from seeded_accounts
    union all select 'cards', card_num, account_num from bank_cards
    where account_num is null or account_num in (select account_num from seeded_accounts)
)"""

SEED_DIMENSIONS = f"with {_SEEDED} select * from seeded"

WAREHOUSE_BOOTSTRAP = f"""
with {_SEEDED}
select table_name, count(key_value) as row_count,
    if(table_name in ('clients', 'accounts', 'cards'), '2024-01-01', '1900-01-01')::timestamp as last_update
from unnest(['clients', 'accounts', 'cards', 'terminals', 'transactions', 'blacklist', 'fraud_report']) t(table_name)
left join seeded using (table_name) group by table_name
"""

CHECK_SEED_TYPES = " union all ".join(
    f"""
    select '{table}' as table_name, '{column}' as column_name, {limit} as allowed_length,
        count({column}) as filled_rows, max(length({column}))::int as max_length,
        count(*) filter (length({column}) > {limit}) as bad_rows,
        min({dimension.key}) filter (length({column}) > {limit}) as first_bad_key
    from {table}
    """
    for table, dimension in zip(
        ("bank_clients", "bank_accounts", "bank_cards"), DIMENSIONS, strict=True
    )
    for column, limit in dimension.lengths.items()
)
