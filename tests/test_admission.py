import random

import pytest

from cardwarden.operators.admission import (
    find_conflicting_batches,
    find_batches_with_unmet_dependencies,
)
from tests.support.results import assert_same_rows
from tests.support.tables import create_df

RNG = random.Random(11)
KEY_CONFLICT_CASES = {
    "none": [],
    "chain": [{n, n + 1} for n in range(7)],
    "one key wanted by all": [{0, n} for n in range(200)],
    "tangle": [set(RNG.sample(range(40), 3)) for _ in range(40)],
}


def pairs(spark, keys_by_batch):
    return create_df(
        spark,
        "batch int, key int",
        [(batch, key) for batch, keys in enumerate(keys_by_batch) for key in keys],
    )


@pytest.mark.parametrize("shape", KEY_CONFLICT_CASES)
def test_keys_conflict_only_with_accepted_batches(spark, shape):
    accepted_keys, rejected_batches = set(), []
    for batch, keys in enumerate(KEY_CONFLICT_CASES[shape]):
        if keys & accepted_keys:
            rejected_batches.append((batch,))
        else:
            accepted_keys |= keys
    assert_same_rows(
        find_conflicting_batches(pairs(spark, KEY_CONFLICT_CASES[shape])),
        rejected_batches,
    )


def test_only_earlier_accepted_batches_satisfy_dependencies(spark):
    required_keys = [set(), {1}, {2}, {9}, {4}, set(), {9, 3}, {7}]
    provided_keys = [{1}, {1, 2}, {2, 3}, {9, 4}, {4}, {9}, {9, 3}, {7}]
    assert_same_rows(
        find_batches_with_unmet_dependencies(
            pairs(spark, required_keys), pairs(spark, provided_keys)
        ),
        [(3,), (4,), (7,)],
    )
