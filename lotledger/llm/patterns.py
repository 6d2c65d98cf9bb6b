"""Choose packing patterns and their repeat counts from a histogram of piece lengths.

Implements non-negative least squares histogram packing (Krell et al., "Efficient sequence packing
without cross-contamination", 2021). The cost depends on the capacity, not the corpus size: there
are about capacity² / 12 patterns, or 350,000 for 2,048 tokens.
"""

from collections import Counter

import numpy as np

# A pattern maps each length to the number of pieces of that length in one sequence.
Plan = list[tuple[Counter[int], int]]

_PRICING_PASSES = 40
_DESCENT_STEPS = 150


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Return patterns and repeat counts that pack exactly ``histogram[n]`` pieces of each length n.

    The last index of the histogram is the capacity.
    """
    patterns = enumerate_full_patterns(histogram)
    # Excess short pieces bias the fit, which absorbs them using the complements of long pieces.
    # A second fit adds slack so leftover short pieces cost nothing: they pack well on their own.
    short_lengths = np.flatnonzero(histogram[: len(histogram) // 4])
    slack = short_lengths[:, None] * np.array([1, 0, 0])
    fits = (
        fit_repeats(columns, histogram)
        for columns in (patterns, np.vstack([patterns, slack]))
    )
    plans = (
        _round_and_complete(patterns, fit[: len(patterns)], histogram) for fit in fits
    )
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all combinations of up to three observed lengths that sum to capacity, zero-padded."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    patterns = [np.empty((0, 3), np.int32)]
    for longest in np.flatnonzero(histogram).tolist():
        remaining = capacity - longest
        middle = np.arange(
            (remaining + 1) // 2, min(longest, remaining) + 1, dtype=np.int32
        )
        middle = middle[is_present[middle] & is_present[remaining - middle]]
        patterns.append(
            np.column_stack([np.full_like(middle, longest), middle, remaining - middle])
        )
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Each pass adds the patterns that would most reduce the squared error to the active set, refits
    it, and drops those that reach zero. The solution is sparse, so rounding error is small.
    """
    repeats = np.zeros(len(patterns))
    rng = np.random.default_rng(0)
    for _ in range(_PRICING_PASSES):
        active = np.flatnonzero(repeats)
        gain = _compute_residual(patterns[active], repeats[active], histogram)[
            patterns
        ].sum(axis=1)
        if gain.max(initial=0) < 0.01:
            break
        # Without jitter, every length would be paired with the same few lengths.
        gain *= rng.random(len(gain))
        best_gain = np.full(len(histogram), 1e-9)
        sampled_lengths = patterns[
            np.arange(len(patterns)), rng.integers(3, size=len(patterns))
        ]
        np.maximum.at(best_gain, sampled_lengths, gain)
        active = np.union1d(active, np.flatnonzero(gain >= best_gain[sampled_lengths]))
        repeats[active] = _descend(patterns[active], repeats[active], histogram)
    return repeats


def _compute_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual.astype(float)


def _descend(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run projected gradient descent with momentum, scaling steps by the Gram matrix row sums."""
    length_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    step_size = 1 / length_counts[patterns].sum(axis=1)
    lookahead = repeats
    for iteration in range(_DESCENT_STEPS):
        neg_gradient = _compute_residual(patterns, lookahead, histogram)[
            patterns.T
        ].sum(axis=0)
        updated = np.maximum(lookahead + step_size * neg_gradient, 0)
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def _round_and_complete(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Plan:
    remaining = histogram.astype(np.int64)
    plan: Plan = []
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        pattern = Counter(length for length in patterns[index].tolist() if length)
        _add_pattern(plan, remaining, pattern, int(repeats[index] + 0.5))
    while remaining.any():
        _add_pattern(plan, remaining, _best_fit(remaining), int(remaining.max()))
    return plan


def _best_fit(remaining: np.ndarray) -> Counter[int]:
    """Greedily build one pattern from the longest remaining pieces, preferring an exact fill."""
    remaining = remaining.copy()
    free_space = len(remaining) - 1
    pattern: Counter[int] = Counter()
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        length = candidates[-1]
        if pattern and length < free_space:
            has_complement = remaining[free_space - candidates] > (
                2 * candidates == free_space
            )
            fills_evenly = (free_space % candidates == 0) & (
                remaining[candidates] * candidates >= free_space
            )
            # Among lengths that allow an exact fill, pick the one with the most unpacked tokens.
            if len(exact_fits := candidates[has_complement | fills_evenly]):
                length = exact_fits[np.argmax(remaining[exact_fits] * exact_fits)]
        pattern[int(length)] += 1
        remaining[length] -= 1
        free_space -= length
    return pattern


def _add_pattern(
    plan: Plan, remaining: np.ndarray, pattern: Counter[int], max_repeats: int
) -> None:
    """Add a pattern up to ``max_repeats`` times, limited by and deducted from ``remaining``."""
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in pattern.items()),
    )
    if repeats:
        plan.append((pattern, repeats))
        for length, count in pattern.items():
            remaining[length] -= count * repeats
