"""Common table expressions (CTEs) shared by the DuckDB queries in this package.

They are written for clarity, not scale: they use one window per key and process files and snapshots sequentially.
"""

OPEN_END = "timestamp '2999-12-31 23:59:59'"
IS_CURRENT = f"(effective_to = {OPEN_END} and deleted_flg = 0)"
IS_SUCCESSFUL_DEBIT = (
    "(oper_result = 'SUCCESS' and oper_type in ('PAYMENT', 'WITHDRAW'))"
)
HISTORY_COLUMNS = """terminal_id, terminal_type, terminal_city, terminal_address, effective_from,
    strftime(effective_to, '%Y-%m-%d %H:%M:%S') as effective_to, deleted_flg"""

ACTIVE_TERMINALS = f"""
in_service as (
    select * from terminal_history where {IS_CURRENT}
    qualify effective_from = max(effective_from) over (partition by terminal_id)
)"""

TRANSACTIONS_WITH_OWNER = f"""
clients as (
    select *, concat_ws(' ', last_name, first_name, patronymic) as fio from bank_clients where {IS_CURRENT}
),
accounts as (select * from bank_accounts where {IS_CURRENT}),
cards as (select * from bank_cards where {IS_CURRENT}),
owned as (
    select t.*, account_num, valid_to as account_valid_to, client_id, fio, passport_num, passport_valid_to, phone
    from card_transactions t
    join cards using (card_num) join accounts using (account_num) join clients on client = client_id
)"""

# The gap columns in the CTEs below are in microseconds.
VISITS = f"""{TRANSACTIONS_WITH_OWNER}, {ACTIVE_TERMINALS},
visits as (
    select o.*, terminal_city from owned o join in_service on terminal = terminal_id where trans_date is not null
)"""

MOVES = """
numbered_visits as (
    select *, dense_rank() over (order by passport_num) as holder,
        row_number() over (partition by passport_num order by trans_date, trans_id) as n
    from visits
),
moves as (
    select b.*, a.trans_id as previous_trans_id, a.terminal_city as from_city, a.fio as from_fio,
        a.phone as from_phone, epoch_us(b.trans_date) - epoch_us(a.trans_date) as gap
    from numbered_visits a join numbered_visits b on a.holder = b.holder and a.n + 1 = b.n
    where a.terminal_city <> b.terminal_city
)"""

ATTEMPTS = """
attempts as (
    select *, row_number() over card as n,
        epoch_us(trans_date) - epoch_us(lag(trans_date) over card) as gap,
        lag(oper_result) over card = 'REJECT' and lag(amt) over card > amt as is_lower_retry
    from owned where trans_date is not null
    window card as (partition by card_num order by trans_date, trans_id)
)"""

_HITS = f"""{VISITS}, {MOVES}, {ATTEMPTS},
flags as (
    select trans_id, 1 as event_code, fio, phone
    from owned join passport_blacklist using (passport_num) where trans_date::date >= entry_dt
    union all
    select trans_id, 2, fio, phone from owned where trans_date::date >= passport_valid_to
    union all
    select trans_id, 3, fio, phone from owned where trans_date::date >= account_valid_to
    union all
    select trans_id, 4, from_fio, from_phone from moves where {{reported_hops}}
    union all
    select trans_id, 5, fio, phone from attempts
    qualify {IS_SUCCESSFUL_DEBIT} and 3 = count(*) filter (is_lower_retry and {{quick_retry}})
        over (partition by card_num order by n rows 2 preceding)
),
hits as (
    select o.* exclude (fio, phone), f.* exclude (trans_id), trans_date as event_dt, passport_num as passport,
        -- The report's event types, by event code.
        ['Заблокированный паспорт', 'Просроченный паспорт', 'Недействительный договор',
         'Операции в разных городах', 'Подбор суммы'][event_code] as event_type
    from flags f join owned o using (trans_id)
)"""

FIRST_HOPS = """gap // 1000000 % 86400 < 7200
    qualify row_number() over (partition by passport_num, from_fio, from_phone order by n) = 1"""
HITS = _HITS.format(
    reported_hops=FIRST_HOPS, quick_retry="gap // 1000000 % 3600 < 1260"
)
ELAPSED_HITS = _HITS.format(reported_hops="gap <= 3600e6", quick_retry="gap <= 1200e6")

TYPED_LINES = """
parsed_lines as (
    select *,
        if(transaction_id similar to '-?[0-9]+', try_cast(transaction_id as bigint), null) as trans_id,
        if(transaction_date similar to '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}'
            and transaction_date >= '0001', try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'), null) as trans_date,
        if(amount similar to '-?[0-9]+([.,][0-9]+)?', round(try_cast(
            regexp_extract(replace(amount, ',', '.'), '^[^.]*(.{0,4})') as decimal(37, 3)), 2), null) as any_amt
    from transaction_feed
),
typed_lines as (
    select * exclude (any_amt), if(abs(any_amt) < 100000000000000, any_amt, null)::decimal(16, 2) as amt,
        (transaction_id is not null and trans_id is null) or (transaction_date is not null and trans_date is null)
            or (amount is not null and amt is null) as malformed
    from parsed_lines
)"""

VALIDATED_LINES = f"""{TYPED_LINES},
judged_lines as (
    select *, case
        when malformed or length(card_num) > 19 or length(oper_type) > 10 or length(oper_result) > 7
            or length(terminal) > 5 then 'type'
        when oper_type not in ('PAYMENT', 'DEPOSIT', 'WITHDRAW') or oper_result not in ('SUCCESS', 'REJECT')
            then 'domain'
        when trans_id is null then 'null_id'
        when card_num is not null and card_num not in (select card_num from bank_cards) then 'unknown_card'
        when trans_id in (select trans_id from card_transactions) then 'stored' end as fault
    from typed_lines
)"""

APPENDED = f"""{VALIDATED_LINES},
sound_files as (
    select feed_date, file_name, list(trans_id) as ids, row_number() over (order by feed_date, file_name) as turn
    from judged_lines group by feed_date, file_name
    having count(fault) = 0 and count(distinct trans_id) = count(*)
),
file_turns(turn, accepted, taken) as (
    select 0::bigint, false, []::bigint[]
    union all
    select f.turn, not list_has_any(taken, ids), if(list_has_any(taken, ids), taken, taken || ids)
    from file_turns t join sound_files f on f.turn = t.turn + 1
),
accepted_files as (select feed_date, file_name from sound_files join file_turns using (turn) where accepted),
appended as (
    select trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, feed_date
    from judged_lines join accepted_files using (feed_date, file_name)
)"""

NEW_BLACKLIST_ENTRIES = """
unstored_listings as (
    select feed_date, file_name, passport_num, count(*) as times, min(entry_dt) as entry_dt
    from blacklist_feed
    anti join passport_blacklist using (passport_num)
    anti join (select * from blacklist_feed where length(passport_num) > 11) using (feed_date, file_name)
    where passport_num is not null group by all
),
lists as (
    select feed_date, file_name, row_number() over (order by feed_date, file_name) as turn,
        list(passport_num) as listed, coalesce(list(passport_num) filter (times > 1), []) as repeated
    from unstored_listings group by feed_date, file_name
),
list_turns(turn, accepted, known) as (
    select 0::bigint, false, []::varchar[]
    union all
    select l.turn, list_has_all(known, repeated), if(list_has_all(known, repeated), known || listed, known)
    from list_turns t join lists l on l.turn = t.turn + 1
),
new_entries as (
    select passport_num, entry_dt, feed_date as listed_on
    from unstored_listings join lists using (feed_date, file_name) join list_turns using (turn)
    where accepted qualify turn = min(turn) over (partition by passport_num)
),
merged_blacklist as (select * from passport_blacklist union all select passport_num, entry_dt from new_entries)"""

VALID_SNAPSHOTS = """
sound_snapshots as (
    select feed_date from terminal_feed group by feed_date
    having count(distinct terminal_id) = count(*) and 0 = count(*) filter (length(terminal_id) > 5
        or terminal_type not in ('ATM', 'POS') or length(terminal_city) > 128 or length(terminal_address) > 128)
)"""


def terminal_changes(change_types: str = "'new', 'changed', 'deleted'") -> str:
    """Build CTEs for the changes from each valid snapshot in date order, applying only ``change_types``."""
    return f"""{VALID_SNAPSHOTS},
snapshots as (
    select feed_date, row_number() over (order by feed_date) as turn from sound_snapshots
    where not exists (select 1 from terminal_history where effective_from >= feed_date)
),
terminal_turns(turn, terminal_id, held, in_service, change_type) as (
    select 0::bigint, terminal_id, [terminal_type, terminal_city, terminal_address],
        effective_from is not null, null::varchar
    from (select terminal_id from terminal_history union select terminal_id from terminal_feed)
    left join (with {ACTIVE_TERMINALS} select * from in_service) using (terminal_id)
    union all
    select turn, terminal_id, if(kind in ('new', 'changed'), listed, held),
        if(kind is null, in_service, is_listed), kind
    from (
        select s.turn, t.terminal_id, held, in_service, f.terminal_id is not null as is_listed,
            [terminal_type, terminal_city, terminal_address] as listed,
            case when is_listed and not in_service then 'new' when in_service and not is_listed then 'deleted'
                when in_service and (held[1] <> listed[1] or held[2] <> listed[2] or held[3] <> listed[3])
                then 'changed' end as seen,
            if(seen in ({change_types}), seen, null) as kind
        from terminal_turns t join snapshots s on s.turn = t.turn + 1
        left join terminal_feed f on f.feed_date = s.feed_date and f.terminal_id = t.terminal_id
    )
),
terminal_changes as (
    select terminal_id, held[1] as terminal_type, held[2] as terminal_city, held[3] as terminal_address,
        feed_date::timestamp as snapshot_time, change_type
    from terminal_turns join snapshots using (turn) where change_type is not null
)"""


def merged_history(changes_cte: str = terminal_changes()) -> str:
    """Build CTEs that merge the given ``terminal_changes`` into the SCD2 history."""
    return f"""{changes_cte},
merged_history as (
    select v.* replace (coalesce((
        select min(snapshot_time) - interval 1 second from terminal_changes c
        where c.terminal_id = v.terminal_id and change_type <> 'new'
            and snapshot_time > v.effective_from and v.effective_to = {OPEN_END}), effective_to) as effective_to)
    from (
        select * from terminal_history
        union all select * exclude (change_type), {OPEN_END}, (change_type = 'deleted')::int from terminal_changes
    ) v
)"""
