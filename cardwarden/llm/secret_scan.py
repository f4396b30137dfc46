"""Detect credentials in text and distinguish live ones from examples by the number of distinct owners.

A value published by many owners is a tutorial example or a public checksum. A value with a single owner is probably
a real secret, regardless of how many repositories contain it. Everything runs in the JVM; only matches are
shuffled, and only their hashes are stored or returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cardwarden.functions.columns import first_matching_label
from cardwarden.llm.batches import sanitize_text
from cardwarden.operators.joins import lookup_join
from cardwarden.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A rule that finds leftmost non-overlapping matches of ``pattern`` and keeps those whose value matches ``test``.

    The value (the secret itself) is capture group ``value_group``, at the end of the match. A ``tentative``
    match is reported only if it is classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    test: str = ""
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        test=".{8}",
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
    Detector(
        "opaque",
        "[A-Za-z0-9+_-]{24,}",
        test="^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])",
        tentative=True,
    ),
)
# Placeholder indicators: common keywords, sequential digits, or the same character six times in a row.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|12345678|(.)\1{5}"


def find_secrets(
    documents: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    min_example_owners: int = 3,
    detectors: Sequence[Detector] = DETECTORS,
    whole_matches: bool = False,
) -> DataFrame:
    """Return one row per detected secret, classified by ``verdict``.

    Also returns ``doc_id``, ``kind``, the value's ``start`` and ``end`` (code points, end exclusive) and
    ``value_sha256``, and the corpus-wide counts of ``repositories`` and ``owners`` with that value.
    With ``whole_matches``, ``start`` is the start of the match, so the span includes the key of an assignment.

    The verdict is ``example`` for at least ``min_example_owners`` owners, ``shared`` for fewer but more than one,
    ``placeholder`` for a dummy value with one owner, and otherwise ``live``. ``repository`` and ``owner`` are column
    names in ``documents``.

    Null and empty texts have no matches. All null owners count as one, as do an owner's null repositories.
    Rows are deduplicated by id, repository, owner and text.
    """
    candidates = materialize(_find_candidates(documents, repository, owner, detectors))
    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    repos_per_owner = occurrences.groupBy("value_sha256", "owner").count()
    value_counts = repos_per_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )

    num_owners = col("owners")
    cases = {
        "example": num_owners >= min_example_owners,
        "shared": num_owners > 1,
        "placeholder": col("is_placeholder"),
    }
    classified = lookup_join(candidates, value_counts, "value_sha256").withColumn(
        "verdict", first_matching_label(cases, otherwise="live")
    )
    findings = classified.filter(~col("tentative") | (col("verdict") == "live"))
    start = col("match_start" if whole_matches else "value_start").alias("start")
    return findings.select(
        "doc_id",
        "kind",
        start,
        "end",
        "value_sha256",
        "repositories",
        "owners",
        "verdict",
    )


def _find_candidates(
    documents: DataFrame, repository: str, owner: str, detectors: Sequence[Detector]
) -> DataFrame:
    """Locate matches using a running sum of match and gap lengths, since no built-in returns all match positions."""
    text = col("text")
    texts = documents.select(
        "doc_id",
        col(repository).alias("repository"),
        col(owner).alias("owner"),
        sanitize_text().alias("text"),
    )
    match_cols = {
        f"found_{i}": regexp_extract_all(text, lit(d.pattern), 0)
        for i, d in enumerate(detectors)
    }
    detector_matches = [
        _add_gap_lengths(col(name), text, detectors[i], i)
        for i, name in enumerate(match_cols)
    ]
    key_cols = ["doc_id", "repository", "owner", "text_hash"]
    scanned = texts.withColumns(match_cols | {"text_hash": xxhash64(text)})
    matches = (
        scanned.select(*key_cols, posexplode(concat(*detector_matches)))
        .select(*key_cols, "pos", "col.*")
        .distinct()
    )

    def select_by_detector(build_expr) -> Column:
        return coalesce(
            *(
                when(col("detector") == i, build_expr(d))
                for i, d in enumerate(detectors)
            )
        )

    end = F.sum(col("gap") + length("match")).over(
        Window.partitionBy(*key_cols, "detector").orderBy("pos")
    )
    value = select_by_detector(
        lambda d: regexp_extract("match", d.pattern, d.value_group)
    )
    with_offsets = matches.withColumns({"end": end, "value": value})
    return with_offsets.filter(
        select_by_detector(lambda d: col("value").rlike(d.test))
    ).select(
        "doc_id",
        "repository",
        "owner",
        select_by_detector(lambda d: d.kind).alias("kind"),
        (col("end") - length("match")).alias("match_start"),
        (col("end") - length("value")).alias("value_start"),
        "end",
        sha2("value", 256).alias("value_sha256"),
        col("value").rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
        select_by_detector(lambda d: d.tentative).alias("tentative"),
    )


def _add_gap_lengths(
    matches: Column, text: Column, detector: Detector, detector_index: int
) -> Column:
    """Pair each match with the length of the gap since the previous match. Texts without a match are not split."""
    gaps = when(
        size(matches) > 0, F.slice(split(text, detector.pattern), 1, size(matches))
    ).otherwise(matches)
    return zip_with(
        matches,
        gaps,
        lambda match, gap: struct(
            lit(detector_index).alias("detector"),
            match.alias("match"),
            length(gap).alias("gap"),
        ),
    )
