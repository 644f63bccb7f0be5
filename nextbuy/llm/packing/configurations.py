"""Bin packing of a length histogram using the configuration linear program (Gilmore and Gomory, 1961).

A *configuration* is a multiset of lengths that fits in one sequence. The LP chooses how often to use
each configuration, minimising total usage while covering the demand for every length.

1. *Multiplicative weights.* Every length has a weight, and a configuration's usage is proportional to the
   product of its lengths' weights. Each update multiplies a weight by a power of its demand-to-coverage
   ratio. The log weights, scaled by a gradually annealed temperature, become the dual prices of the
   lengths.
2. *Pricing.* A single knapsack dynamic program finds the highest-priced way to fill any remaining
   capacity. This completes a configuration for each length. New columns enter the LP and unused ones are pruned.
3. *Rounding.* Usage is rounded down, or to the nearest integer while enough pieces remain, and the rest
   are packed with best-fit decreasing. If it saves sequences, underfilled configurations are rounded to
   zero, as are those with short pieces, which can then fill the gaps between the remaining pieces.

The cost depends only on the capacity, never on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import chain

import numpy as np

from nextbuy.config import SEED

# (length, count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

_TEMPERATURES = np.geomspace(5e-3, 1e-3, 20)
_UPDATES_PER_PRICING = 100
_MOMENTUM = 0.95
_MAX_RANDOM_PIECES = 4
# Fractions of the maximum usage that demand allows a configuration: its usage at a price of 1, and the pruning threshold.
_NEUTRAL_SHARE = 0.3
_NEGLIGIBLE_SHARE = 2e-3
# Pieces up to this fraction of the sequence capacity count as short.
_SHORT_SHARE = 1 / 16


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return sequence counts per configuration that pack exactly ``histogram[length]`` pieces of each length."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    if not histogram:
        return {}
    lp_solution = solve_lp_relaxation(histogram, capacity)
    full_only = {
        configuration: usage
        for configuration, usage in lp_solution.items()
        if _size(configuration) == capacity
    }
    full_without_short = {
        configuration: usage
        for configuration, usage in full_only.items()
        if configuration[-1][0] > _SHORT_SHARE * capacity
    }
    candidate_plans = [
        _round_plan(subset or lp_solution, histogram, capacity, to_nearest)
        for subset in (lp_solution, full_only, full_without_short)
        for to_nearest in (True, False)
    ]
    return min(candidate_plans, key=lambda plan: sum(plan.values()))


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return a near-optimal solution to the LP relaxation using column generation."""
    lengths = np.array(sorted(histogram))
    demand = np.zeros(capacity + 1)
    demand[lengths] = [histogram[length] for length in lengths]
    prices = baseline_prices = np.arange(capacity + 1) / capacity
    # A short length can occur so often in a configuration that an error in its price would dominate the others.
    damping = np.minimum(4 * baseline_prices, 1) ** 2
    singletons = [((length, 1),) for length in lengths.tolist()]
    rng = np.random.default_rng(SEED)
    plan: dict[Configuration, float] = {}
    for temperature in _TEMPERATURES:
        completions = solve_pricing_knapsack(lengths, prices, capacity)
        partial_configs = [
            *singletons,
            *_sample_partial_configurations(demand, len(lengths), rng),
        ]
        new_columns = [
            _merge_configurations(config, completions[capacity - _size(config)])
            for config in partial_configs
        ]
        prices = baseline_prices + damping * (prices - baseline_prices)
        plan = _balance_prices(
            list(dict.fromkeys([*new_columns, *plan])), demand, prices, temperature
        )
    return plan


def solve_pricing_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> list[Configuration]:
    """Return the highest-priced configuration for each size limit below ``capacity``. ``lengths`` must be ascending."""
    best_values = np.zeros(capacity)
    solutions = [()] * capacity
    values = prices[lengths]
    n_fitting = np.searchsorted(lengths, np.arange(capacity), side="right")
    for limit in range(lengths[0], capacity):
        candidate_values = (
            best_values[limit - lengths[: n_fitting[limit]]]
            + values[: n_fitting[limit]]
        )
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            length = int(lengths[best_idx])
            best_values[limit], solutions[limit] = candidate_values[
                best_idx
            ], _merge_configurations(solutions[limit - length], ((length, 1),))
    return solutions


def _sample_partial_configurations(
    demand: np.ndarray, n_samples: int, rng: np.random.Generator
) -> list[Configuration]:
    """Sample partial configurations weighted by demand, so columns don't all share the few highest-priced lengths."""
    cumulative_demand = np.cumsum(demand)
    free_space = np.full(n_samples, len(demand) - 1)
    sampled_lengths = []
    n_pieces = rng.integers(2, _MAX_RANDOM_PIECES + 1, n_samples)
    for piece_idx in range(_MAX_RANDOM_PIECES):
        sampled_lengths.append(
            np.searchsorted(
                cumulative_demand, rng.random(n_samples) * cumulative_demand[free_space]
            )
            * (piece_idx < n_pieces)
        )
        free_space -= sampled_lengths[-1]
    return [
        _merge_configurations((), [(length, 1) for length in sample if length])
        for sample in np.array(sampled_lengths).T.tolist()
    ]


def _balance_prices(
    columns: list[Configuration],
    demand: np.ndarray,
    prices: np.ndarray,
    temperature: float,
) -> dict[Configuration, float]:
    """Update ``prices`` in place to move coverage towards demand, and return the usage of non-negligible columns."""
    sizes = list(map(len, columns))
    column_idx = np.repeat(np.arange(len(columns)), sizes)
    column_offsets = np.cumsum([0, *sizes[:-1]])
    length, count = (
        np.fromiter(chain.from_iterable(chain.from_iterable(columns)), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )
    max_usage = np.minimum.reduceat(demand[length] / count, column_offsets)
    active_lengths = np.flatnonzero(demand)
    # All weights in a configuration update at once, so scale each step by its length's fraction of the capacity.
    step = np.zeros(len(active_lengths))
    step_size = temperature * active_lengths / (len(prices) - 1)
    for _ in range(_UPDATES_PER_PRICING):
        prices[active_lengths] += step_size * step
        log_weights = (
            np.bincount(column_idx, count * prices[length]) - 1
        ) / temperature
        usage = _NEUTRAL_SHARE * max_usage * np.exp(np.clip(log_weights, -500, 500))
        log_ratio = np.log(
            demand[active_lengths]
            / np.bincount(length, count * usage[column_idx])[active_lengths]
        )
        step = log_ratio + _MOMENTUM * np.clip(step, -1, 1) * (step * log_ratio > 0)
    return {
        columns[i]: usage[i]
        for i in np.flatnonzero(usage > _NEGLIGIBLE_SHARE * max_usage)
    }


def _merge_configurations(
    configuration: Configuration, additions: Iterable[tuple[int, int]]
) -> Configuration:
    counts = dict(configuration)
    for length, count in additions:
        counts[length] = counts.get(length, 0) + count
    return tuple(sorted(counts.items(), reverse=True))


def _size(configuration: Configuration) -> int:
    return sum(length * count for length, count in configuration)


def _round_plan(
    lp_solution: Mapping[Configuration, float],
    histogram: Mapping[int, int],
    capacity: int,
    to_nearest: bool,
) -> dict[Configuration, int]:
    requests = sorted(
        (
            (usage, int(usage), configuration)
            for configuration, usage in lp_solution.items()
        ),
        reverse=True,
    )
    if to_nearest:
        requests += sorted(
            (
                (usage % 1, 1, configuration)
                for usage, _, configuration in requests
                if usage % 1 >= 0.5
            )
        )[::-1]
    remaining, plan = dict(histogram), Counter()
    for _, n_requested, configuration in requests:
        if n_allocated := min(
            n_requested,
            *(remaining[length] // count for length, count in configuration),
        ):
            plan[configuration] += n_allocated
            for length, count in configuration:
                remaining[length] -= n_allocated * count
    return dict(_place_best_fit(plan, remaining, capacity))


def _place_best_fit(
    plan: Counter, remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Pack the remaining pieces using best-fit decreasing. Identical sequences are filled in bulk."""
    bins_by_free_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(configuration: Configuration, n_sequences: int) -> None:
        if n_sequences:
            free_space = capacity - _size(configuration)
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((configuration, n_sequences))

    for entry in [((), sum(remaining.values())), *plan.items()]:
        add_bins(*entry)
    for length, n_remaining in sorted(remaining.items(), reverse=True):
        while n_remaining:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            configuration, n_sequences = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_spaces.remove(free_space)
            pieces_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // pieces_per_sequence)
            add_bins(configuration, n_sequences - n_filled)
            add_bins(
                _merge_configurations(configuration, [(length, pieces_per_sequence)]),
                n_filled,
            )
            n_remaining -= pieces_per_sequence * n_filled
    final_plan: Counter = Counter()
    for free_space in free_spaces:
        for configuration, n_sequences in bins_by_free_space[free_space]:
            final_plan[configuration] += n_sequences
    del final_plan[()]
    return final_plan
