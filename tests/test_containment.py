import random

import pytest

from lotledger.operators.containment import containment_join
from tests.support import to_multiset, frame

SCHEMA = "key int, one array<string>, two array<string>"


def generate_random_rows(rng: random.Random) -> list[tuple]:
    def sample_letters() -> tuple[str, ...]:
        return tuple(sorted(rng.sample("abcde", rng.randint(0, 4))))

    rows = [(rng.randrange(2), sample_letters(), sample_letters()) for _ in range(150)]
    return rows + rows[:10]


@pytest.mark.parametrize("either_way", [False, True])
def test_containment_join_returns_each_matching_pair_once(spark, any_route, either_way):
    rng = random.Random(0)
    left_rows = generate_random_rows(rng)
    right_rows = generate_random_rows(rng)

    def satisfies_containment(left, right) -> bool:
        return set(left) >= set(right) or (either_way and set(left) <= set(right))

    expected = {
        (*left, *right[1:])
        for left in left_rows
        for right in right_rows
        if left[0] == right[0] and all(map(satisfies_containment, left[1:], right[1:]))
    }
    joined_df = containment_join(
        frame(spark, left_rows, SCHEMA),
        frame(spark, right_rows, SCHEMA),
        keys=["key"],
        sets=["one", "two"],
        either_way=either_way,
    )
    assert to_multiset(joined_df) == to_multiset(expected)
