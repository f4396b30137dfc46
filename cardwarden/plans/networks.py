"""Graph analysis of the links between clients, cards and terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwarden.fraud import identities, networks, rings
from cardwarden.fraud.bank import BankData, materialize_card_owners
from cardwarden.fraud.rules import all_hits
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.versions import current_rows
from cardwarden.schemas import (
    BLACKLIST,
    CLIENTS,
    FRAUD_LABELS,
    NETWORK_TRANSACTIONS,
    TRANSACTIONS,
)
from cardwarden.sources.extracts import Extracts


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current clients into connected components linked by shared passport or phone numbers."""
    return identities.cluster_clients(
        current_rows(Extracts(spark, data_dir).read(CLIENTS))
    )


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current clients connected to a blacklisted passport in the identity graph, with the shortest distance."""
    extracts = Extracts(spark, data_dir)
    return identities.compute_blacklist_distances(
        current_rows(extracts.read(CLIENTS)), extracts.read(BLACKLIST)
    )


def card_terminal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from blacklisted clients' cards through the card-terminal graph."""
    extracts = Extracts(spark, data_dir)
    seed_cards = lookup_join(
        materialize_card_owners(extracts),
        extracts.read(BLACKLIST),
        "passport_num",
        "left_semi",
    )
    return networks.propagate_risk(extracts.read(TRANSACTIONS), seed_cards)


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals used by multiple cards in the week before each card's first confirmed fraud."""
    extracts = Extracts(spark, data_dir)
    return networks.find_common_purchase_points(
        extracts.read(TRANSACTIONS), extracts.read(FRAUD_LABELS)
    )


def fraud_ring_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of flagged cards that share owners or co-occur at the same terminals."""
    bank = BankData.of(Extracts(spark, data_dir))
    return rings.find_fraud_rings(
        all_hits(bank, details=False), bank.transactions, bank.owners
    )


def travelling_card_crews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards, flagged or not, that co-occur across terminals in the other card network's transactions."""
    return rings.find_co_occurring_card_groups(
        Extracts(spark, data_dir).read(NETWORK_TRANSACTIONS)
    )
