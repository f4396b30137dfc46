"""Test detection of city and passport variants that exact matching misses, using synthetic data."""

from cardwarden.fraud.spellings import find_city_variants, find_malformed_passports
from cardwarden.schemas import TERMINALS
from tests.support.results import assert_same_rows
from tests.support.tables import CURRENT_VERSION_FIELDS, create_df


def test_city_variants_map_to_most_frequent_spelling(spark):
    cities = ["Орёл", "Орёл", "г. ОРЕЛ", "Орёл ", "Гомель", "Омель", None]
    terminals_df = create_df(
        spark,
        TERMINALS,
        [
            (str(n), None, city, None, *CURRENT_VERSION_FIELDS)
            for n, city in enumerate(cities)
        ],
    )
    hops_df = create_df(
        spark,
        "from_city string, to_city string",
        [("Орёл", "Орёл "), ("Орёл ", "Гомель")],
    )
    assert_same_rows(
        find_city_variants(terminals_df, hops_df),
        [("г. ОРЕЛ", "Орёл", 1, 1, 0), ("Орёл ", "Орёл", 1, 1, 1)],
    )


def test_malformed_passport_reports_missed_client_count(spark):
    blacklist_df = create_df(
        spark,
        "passport_num string",
        zip(["0000 000001", "№ 00-00 000001", "№ 00-00 000001", "123", None]),
    )
    clients_df = create_df(
        spark, "passport_num string", zip(["0000 000001", "0000 000001", None])
    )
    assert_same_rows(
        find_malformed_passports(blacklist_df, clients_df),
        [("№ 00-00 000001", "0000 000001", 2), ("123", None, 0)],
    )


def test_malformed_passport_with_exact_client_match_is_not_reported(spark):
    passports_df = create_df(spark, "passport_num string", zip(["1234567890"]))
    assert find_malformed_passports(passports_df, passports_df).collect() == []
