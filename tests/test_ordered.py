import random
from itertools import accumulate

from lotledger.operators.ordered import with_window_stats
from tests.support import to_multiset, frame


def test_window_stats_match_python_reference(spark, any_route):
    rng = random.Random(0)
    rows, expected = [], []
    for group, size in enumerate([400, 1, 2, 90, 3]):
        values = [rng.choice([None, "a", "b"]) for _ in range(size)]
        weights = [rng.randrange(3) for _ in range(size)]
        group_rows = list(zip([group] * size, [None, *range(1, size)], values, weights))
        preceding_maxima = (
            max(filter(None, values[:index]), default=None) for index in range(size)
        )
        window_stats = zip(
            [None, *values], [*values[1:], None], preceding_maxima, accumulate(weights)
        )
        rows += group_rows
        expected += [
            (*row, *stats, sum(weights)) for row, stats in zip(group_rows, window_stats)
        ]
    rng.shuffle(rows)

    input_df = frame(spark, rows, "group int, place int, value string, weight int")
    actual_df = with_window_stats(input_df, ["group"], ["place"])

    assert to_multiset(actual_df) == to_multiset(expected)
