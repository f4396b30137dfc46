"""The five rules of the fraud report.

Each rule produces *hits*: the report columns plus evidence columns from the transaction that triggered it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from cardwarden.concurrency import run_concurrently
from cardwarden.fraud import probing, travel
from cardwarden.fraud.bank import BankData, HotSpots, add_blacklist_date, join_owners
from cardwarden.functions.banking import TIME_ORDER, rejected
from cardwarden.functions.columns import union_all
from cardwarden.functions.times import to_date, moment, on_or_after
from cardwarden.operators.joins import lookup_join, sifted
from cardwarden.operators.sequences import top_n_per_key
from cardwarden.operators.skew import in_hash_sample, should_avoid_shuffle
from cardwarden.operators.timelines import Timelines
from cardwarden.scratch import materialize


@dataclass(frozen=True)
class Rule:
    code: int
    label: str


# The report's event codes and event types.
BLACKLISTED_PASSPORT = Rule(1, "Заблокированный паспорт")
EXPIRED_PASSPORT = Rule(2, "Просроченный паспорт")
EXPIRED_ACCOUNT = Rule(3, "Недействительный договор")
CITY_HOP = Rule(4, "Операции в разных городах")
AMOUNT_PROBING = Rule(5, "Подбор суммы")
RULES = (
    BLACKLISTED_PASSPORT,
    EXPIRED_PASSPORT,
    EXPIRED_ACCOUNT,
    CITY_HOP,
    AMOUNT_PROBING,
)

# Maps each document rule to the owner column holding the first date on which the rule applies.
_INVALID_FROM_COLUMNS = {
    BLACKLISTED_PASSPORT: "entry_dt",
    EXPIRED_PASSPORT: "passport_valid_to",
    EXPIRED_ACCOUNT: "account_valid_to",
}
DOCUMENT_RULES = tuple(_INVALID_FROM_COLUMNS)

REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_code", "event_type")
_HOLDER_COLUMNS = ("client_id", "account_num", "card_num")
_DETAIL_COLUMNS = ("terminal", "amt", "oper_result")
EVIDENCE_COLUMNS = (*_HOLDER_COLUMNS, *_DETAIL_COLUMNS)


@dataclass(frozen=True)
class RuleSettings:
    """Rule evaluation options. The defaults produce the standard report.

    ``elapsed_gaps`` compares actual elapsed time (an hour, twenty minutes) instead of the gap's hour or minute
    field. If ``first_hop_only`` is false, every city hop is reported, not just each client's first.
    """

    elapsed_gaps: bool = False
    first_hop_only: bool = True


DEFAULT_SETTINGS = RuleSettings()


def all_hits(
    bank: BankData,
    settings: RuleSettings = DEFAULT_SETTINGS,
    details: bool = True,
    hot: HotSpots | None = None,
    hops: DataFrame | None = None,
) -> DataFrame:
    """Return one row per transaction and triggered rule, without deduplication.

    Transactions are scanned three times: for hot key detection, the per-card rules and the per-passport rule.
    For large tables, the first scan is also used to exclude cards that cannot trigger a rule from the shuffle by card.
    If ``details`` is false, hits omit the terminal, amount and result, keeping them out of the largest shuffles.
    Pass ``hot`` and ``hops`` to reuse precomputed hot keys and city hops for ``bank``.
    """
    excerpt = (
        _materialize_sample_and_rejects(bank.transactions)
        if should_avoid_shuffle(bank.transactions)
        else bank.transactions
    )
    hot = hot or HotSpots.of(excerpt, bank.owners)
    card_job = partial(_find_card_hits, bank, excerpt, settings, hot, details)
    passport_job = partial(
        city_hop_hits,
        bank.transactions,
        bank.owners,
        bank.terminals,
        settings,
        hot,
        details,
        hops,
    )
    return union_all(
        run_concurrently(bank.transactions.sparkSession, [card_job, passport_job])
    )


def find_hits_before_and_after_load(
    bank: BankData,
    new_transactions: DataFrame,
    history: DataFrame,
    listed: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    details: bool = True,
) -> list[DataFrame]:
    """Run ``all_hits`` before and after loading ``new_transactions``, a terminal ``history`` and ``listed`` passports.

    Both runs cover every transaction. They share hot key detection and the city hop rule's shuffles,
    which are the only ones that move all transactions.
    """
    updated_bank = BankData(
        bank.transactions.unionByName(new_transactions),
        bank.owners,
        history,
        bank.blacklist.unionByName(listed),
    )
    hot = HotSpots.of(updated_bank.transactions, updated_bank.owners)
    hops = _find_city_hops(
        travel.build_visits_before_and_after_load(bank, new_transactions, history, hot),
        settings,
        details,
    )
    jobs = [
        partial(
            all_hits,
            snapshot,
            settings,
            details,
            hot,
            hops.filter(col("loaded") == is_loaded).drop("loaded"),
        )
        for snapshot, is_loaded in ((bank, False), (updated_bank, True))
    ]
    return run_concurrently(bank.transactions.sparkSession, jobs)


def find_document_hits(
    transactions: DataFrame, owners: DataFrame, rules: Sequence[Rule] = DOCUMENT_RULES
) -> DataFrame:
    """Find transactions, regardless of result, made on or after the date a document became invalid.

    All rules share one join. The blacklist rule requires an ``entry_dt`` column in ``owners``.
    """
    # Most documents are still valid after the latest transaction. The rest are usually few enough to broadcast.
    max_trans_date = transactions.agg(F.max("trans_date")).scalar()
    candidate_owners = materialize(
        owners.filter(on_or_after(max_trans_date, _earliest_invalid_date(rules)))
    )
    flagged = join_owners(
        transactions,
        candidate_owners,
        where=on_or_after("trans_date", _earliest_invalid_date(rules)),
    )
    return _explode_rule_hits(flagged, _build_document_conditions(rules))


def find_blacklist_matches(
    transactions: DataFrame, owners: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return transactions flagged by the given blacklist entries, with the owner and entry columns."""
    blocked_cards = materialize(lookup_join(owners, entries, "passport_num"))
    return join_owners(
        transactions, blocked_cards, where=on_or_after("trans_date", "entry_dt")
    )


def city_hop_hits(
    transactions: DataFrame,
    owners: DataFrame,
    history: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
    hot: HotSpots | None = None,
    details: bool = True,
    hops: DataFrame | None = None,
) -> DataFrame:
    """Find rapid city changes. Each hit is the later transaction, reported under the name of the earlier one's owner.

    The two owners differ only when clients share a passport or have none. Pass ``hops`` to reuse precomputed hops.
    """
    if hops is None:
        visits = travel.build_visits(
            transactions, owners.select("card_num", "passport_num"), history, hot
        )
        hops = _find_city_hops(visits, settings, details)
    owners = sifted(
        owners,
        hops.selectExpr("explode(array(card_num, prev_card_num_1)) as card_num"),
        "card_num",
    )
    if settings.first_hop_only:
        # Deduplicate per card first: pooled cards produce many hops, and a client's first hop is also a card's first.
        hops = top_n_per_key(hops, ["prev_card_num_1"], TIME_ORDER)
    # Owner rows are wide, so join them to the few hops instead of sorting them with every visit.
    hops_with_owner = lookup_join(
        hops,
        owners.select(col("card_num").alias("prev_card_num_1"), "fio", "phone"),
        "prev_card_num_1",
    )
    if settings.first_hop_only:
        hops_with_owner = top_n_per_key(
            hops_with_owner, ["passport_num", "fio", "phone"], TIME_ORDER
        )
    hops_with_account = lookup_join(
        hops_with_owner,
        owners.select("card_num", "account_num", "client_id"),
        "card_num",
    )
    return _to_hits(hops_with_account, lit(CITY_HOP.code), details)


def find_amount_probing_hits(
    transactions: DataFrame,
    owners: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find successful probes. Each card has one owner, so owners are joined only to the few matching rows."""
    gap_test = _get_retry_predicate(settings)
    probes = probing.probed_successes(
        probing.of_suspect_cards(transactions, gap_test), gap_test
    )
    return _to_hits(lookup_join(probes, owners, "card_num"), lit(AMOUNT_PROBING.code))


def to_report_rows(hits: DataFrame) -> DataFrame:
    """Select the report columns, which identify the client and event time but not the transaction."""
    return hits.select(*REPORT_COLUMNS)


def to_detail_rows(hits: DataFrame) -> DataFrame:
    """Select the columns for investigators: the transaction and the account and client of the card it used."""
    return hits.select("trans_id", "event_code", "event_dt", *EVIDENCE_COLUMNS)


def _materialize_sample_and_rejects(transactions: DataFrame) -> DataFrame:
    """Materialize, in a single scan, the rows needed to plan the rules' shuffles.

    The hash sample identifies hot keys and the rejects identify candidate cards. ``_latest_transaction_date``
    needs the transactions that are dated after their feed date or have no feed date.
    """
    has_feed_date_anomaly = isnull("feed_date") | (
        to_date("trans_date") > col("feed_date")
    )
    return materialize(
        transactions.filter(
            in_hash_sample("trans_id") | rejected() | has_feed_date_anomaly
        ).drop("oper_type", "feed_date")
    )


def _latest_transaction_date(transactions: DataFrame, excerpt: DataFrame) -> Column:
    """Return the latest transaction date. Only feeds after the latest date in ``excerpt`` can contain a later one."""
    max_date = F.max(to_date("trans_date"))
    excerpt_max_date = excerpt.agg(
        coalesce(max_date, to_date(moment(date.min)))
    ).scalar()
    return greatest(
        excerpt_max_date,
        transactions.filter(col("feed_date") > excerpt_max_date).agg(max_date).scalar(),
    )


def _find_card_hits(
    bank: BankData,
    excerpt: DataFrame,
    settings: RuleSettings,
    hot: HotSpots,
    details: bool,
) -> DataFrame:
    """Find hits for the document and amount probing rules, which share one shuffle by card."""
    transactions, owners, gap_test = (
        bank.transactions,
        bank.owners,
        _get_retry_predicate(settings),
    )
    invalid_from = _earliest_invalid_date(DOCUMENT_RULES).alias("first_bad_day")
    invalid_from_dates = (
        add_blacklist_date(owners, bank.blacklist)
        .select("card_num", invalid_from)
        .dropna()
    )
    if should_avoid_shuffle(transactions):
        invalid_from_dates = materialize(
            invalid_from_dates.filter(
                col("first_bad_day") <= _latest_transaction_date(transactions, excerpt)
            )
        )
        candidate_cards = invalid_from_dates.select("card_num").union(
            probing.find_candidate_cards(excerpt, gap_test, hot)
        )
        transactions, owners = (
            sifted(df, candidate_cards, "card_num") for df in (transactions, owners)
        )
    else:
        invalid_from_dates = materialize(invalid_from_dates)
    attempts = probing.build_card_timelines(transactions, hot)
    attempts = attempts.keeping(
        "oper_type", *(_DETAIL_COLUMNS if details else ("amt", "oper_result"))
    ).joined(invalid_from_dates)
    is_probe = probing.is_successful_probe(gap_test)
    is_flagged = is_probe | on_or_after("trans_date", "first_bad_day")
    flagged = attempts.with_previous(
        probing.COMPARED, probing.REJECTS, where=is_flagged
    )
    conditions = _build_document_conditions(DOCUMENT_RULES) | {AMOUNT_PROBING: is_probe}
    return _explode_rule_hits(
        lookup_join(flagged, add_blacklist_date(owners, bank.blacklist), "card_num"),
        conditions,
        details,
    )


def _find_city_hops(
    visits: Timelines, settings: RuleSettings, details: bool
) -> DataFrame:
    gap_test = (
        travel.within_hop_limit if settings.elapsed_gaps else travel.passes_hour_test
    )
    return travel.find_city_changes(
        visits, gap_test, evidence=["card_num", *(_DETAIL_COLUMNS if details else ())]
    )


def _get_retry_predicate(settings: RuleSettings) -> probing.GapPredicate:
    return (
        probing.within_retry_time
        if settings.elapsed_gaps
        else probing.passes_minute_test
    )


def _earliest_invalid_date(rules: Sequence[Rule]) -> Column:
    return least(*(_INVALID_FROM_COLUMNS[rule] for rule in rules), lit(None))


def _build_document_conditions(rules: Sequence[Rule]) -> dict[Rule, Column]:
    return {
        rule: on_or_after("trans_date", _INVALID_FROM_COLUMNS[rule]) for rule in rules
    }


def _explode_rule_hits(
    transactions_with_owner: DataFrame,
    conditions: Mapping[Rule, Column],
    details: bool = True,
) -> DataFrame:
    codes = array(
        *(when(condition, rule.code) for rule, condition in conditions.items())
    )
    return _to_hits(
        transactions_with_owner.withColumn("code", explode(codes)).filter(
            isnotnull("code")
        ),
        col("code"),
        details,
    )


def _to_hits(flagged: DataFrame, code: Column, details: bool = True) -> DataFrame:
    labels = create_map(
        *(lit(value) for rule in RULES for value in (rule.code, rule.label))
    )
    return flagged.select(
        col("trans_date").alias("event_dt"),
        col("passport_num").alias("passport"),
        "fio",
        "phone",
        code.alias("event_code"),
        labels[code].alias("event_type"),
        "trans_id",
        *(EVIDENCE_COLUMNS if details else _HOLDER_COLUMNS),
    )
