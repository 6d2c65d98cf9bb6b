import random
from itertools import combinations

from lotledger.operators.similarity import find_similar_sets
from tests.support import to_multiset, frame


def test_find_similar_sets_matches_brute_force_jaccard_across_set_sizes(
    spark, any_route
):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(45)]
    token_sets = set()
    for size in [*range(1, 13)] * 3 + [16, 21, 28, 40]:
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(14):
            sampled_tokens = rng.sample(
                base_tokens, size - rng.randint(0, size // 4 + 1)
            )
            extra_tokens = rng.sample(vocabulary, rng.randint(0, 2))
            token_sets.add(
                (rng.choice("aaab"), frozenset(sampled_tokens + extra_tokens))
            )
    expected = [
        (
            left_group,
            *sorted(" ".join(sorted(tokens)) for tokens in (left, right)),
            similarity,
        )
        for (left_group, left), (right_group, right) in combinations(token_sets, 2)
        if left_group == right_group
        and (similarity := len(left & right) / len(left | right)) >= 0.75
    ]
    assert len(expected) > 300

    rows = [(group, sorted(tokens)) for group, tokens in token_sets]
    pairs_df = find_similar_sets(
        frame(spark, rows * 2, "artist string, words array<string>"), "artist"
    )

    assert to_multiset(pairs_df) == to_multiset(expected)
