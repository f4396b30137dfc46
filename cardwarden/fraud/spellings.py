"""Data quality reports on values that break the rules' exact string matching. They list corrections and change no rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    translate,
    when,
)

from cardwarden.functions.columns import total, union_all
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.versions import is_not_deleted, is_open

# A passport number is a four-digit series and six digits; a city name may have the prefix "г.", short for "город".
_PASSPORT_PATTERN = r"\A[0-9]{4} [0-9]{6}\z"
_CITY_TRIM_PATTERN = r"\A *(г\.)? *| +\z"


def find_city_variants(history: DataFrame, hops: DataFrame) -> DataFrame:
    """Find the less common spellings of each city, with counts of their terminal versions and false positive hops.

    A false hop is a hop between two spellings of the same city. It is counted once for each variant spelling involved.
    """
    versions = history.filter(isnotnull("terminal_city")).select(
        "terminal_city",
        lit(1).alias("versions"),
        (is_open() & is_not_deleted()).cast("int").alias("current_versions"),
    )
    false_hops = hops.filter(
        _normalize_city("from_city") == _normalize_city("to_city")
    ).select(
        explode(array("from_city", "to_city")).alias("terminal_city"),
        lit(1).alias("false_hops"),
    )
    count_columns = ("versions", "current_versions", "false_hops")
    spellings = (
        union_all([versions, false_hops])
        .groupBy("terminal_city")
        .agg(*(total(name).alias(name) for name in count_columns))
        .withColumn("city", _normalize_city("terminal_city"))
    )
    canonical_spellings = (
        versions.groupBy("terminal_city")
        .count()
        .groupBy(_normalize_city("terminal_city").alias("city"))
        .agg(
            min_by("terminal_city", struct(-col("count"), "terminal_city")).alias(
                "usual_spelling"
            )
        )
    )
    variants = lookup_join(
        spellings,
        canonical_spellings,
        "city",
        where=col("terminal_city") != col("usual_spelling"),
    )
    return variants.select("terminal_city", "usual_spelling", *count_columns)


def find_malformed_passports(listed: DataFrame, clients: DataFrame) -> DataFrame:
    """Find blacklisted passport numbers that are malformed and match no client record, so they block nobody.

    ``intended`` is the same ten digits in the standard format, and ``clients`` counts the clients with that passport.
    """
    digits = regexp_replace("passport_num", "[^0-9]", "")
    normalized = when(length(digits) == 10, regexp_replace(digits, "^(....)", "$1 "))
    malformed = (
        listed.select("passport_num")
        .filter(~col("passport_num").rlike(_PASSPORT_PATTERN))
        .distinct()
    )
    malformed = lookup_join(
        malformed, clients.select("passport_num"), "passport_num", "left_anti"
    )
    client_counts = clients.groupBy(col("passport_num").alias("intended")).agg(
        count("*").alias("clients")
    )
    return lookup_join(
        malformed.withColumn("intended", normalized), client_counts, "intended", "left"
    ).fillna({"clients": 0})


def _normalize_city(column: str) -> Column:
    return translate(regexp_replace(lower(column), _CITY_TRIM_PATTERN, ""), "ё", "е")
