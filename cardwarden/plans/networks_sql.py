"""DuckDB SQL equivalents of the queries in ``networks`` that have exact results."""

from cardwarden.plans.shared_sql import IS_CURRENT

_LINKS = f"""
clients as (select * from bank_clients where {IS_CURRENT}),
links as (
    select a.client_id as a, b.client_id as b from clients a join clients b using (passport_num)
    where passport_num <> ''
    union
    select a.client_id, b.client_id from clients a join clients b using (phone)
    where phone not in ('', '+7 000 000-00-00')
)"""

IDENTITY_CLUSTERS = f"""
with recursive {_LINKS},
reach(client_id, other) as (
    select client_id, client_id from clients union select client_id, b from reach join links on other = a
)
select client_id, min(other) as cluster_id, count(*) as cluster_size from reach group by client_id
"""

BLACKLIST_LINK_DISTANCE = f"""
with recursive {_LINKS},
sources as (select client_id from clients semi join passport_blacklist using (passport_num)),
reach(source, client_id) as (
    select client_id, client_id from sources union select source, b from reach join links on client_id = a
),
walks(source, client_id, steps, longest) as (
    select source, source, 0, count(*) from reach group by source
    union select source, b, steps + 1, longest from walks join links on client_id = a where steps < longest
)
select client_id, steps as distance, source as source_client_id from walks
qualify row_number() over (partition by client_id order by steps, source) = 1
"""

COMMON_POINTS_OF_PURCHASE = """
with uses as (
    select *, min(trans_date) filter (is_fraud = 1) over (partition by card_num) as fraud_time
    from card_transactions left join fraud_labels using (trans_id)
    where card_num is not null and trans_date is not null
)
select terminal,
    count(distinct card_num)
        filter (trans_date < fraud_time and trans_date >= fraud_time - interval 7 day) as victim_cards,
    count(distinct card_num) as all_cards, victim_cards / all_cards as victim_share
from uses where terminal is not null group by terminal having victim_cards >= 2
"""
