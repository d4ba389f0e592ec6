"""Cube method sampling for one group of documents, balanced on document count and total size.

The inclusion probabilities form a point in the unit cube. The flight phase takes random steps that
preserve both totals. Each step ends on a face of the cube, fixing another document at 0 or 1.
Steps have zero mean, so inclusion probabilities are preserved. The landing phase rounds the rest.
See Deville and Tillé, "Efficient Balanced Sampling: The Cube Method" (2004).

The sampling functions update the inclusion probabilities `probs` in place.
"""

import numpy as np

# Maximum number of documents for which the landing phase enumerates all roundings.
_LANDING_SIZE = 8

# Landing phase cost of a count error of one, as a fraction of the median document's word count.
_COUNT_WEIGHT = 0.1

_EPSILON = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, max_undecided: int
) -> None:
    """Decide all but at most `max_undecided` documents, using vectorised steps on triples."""
    while len(undecided := _undecided_indices(probs)) > max(max_undecided, 2):
        num_triples = min(len(undecided) // 3, len(undecided) - max_undecided)
        triples = rng.permutation(undecided)[: 3 * num_triples].reshape(num_triples, 3)
        directions = np.cross(np.ones(3), sizes[triples])
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_step(probs[triples], directions, rng)


def step_largest_unit(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Take one step on the largest undecided document. The others compensate, weighted by slack."""
    largest, others = _largest_and_others(probs, sizes)
    slack = np.minimum(probs[others], 1 - probs[others])
    mean = np.average(sizes[others], weights=slack)
    if np.ptp(sizes[others]):
        centred = sizes[others] - mean
        delta = slack * (
            1 / slack.sum() + centred * (sizes[largest] - mean) / (slack @ centred**2)
        )
    else:
        # Equal-sized documents cannot preserve both totals, so prioritise the word count.
        delta = slack / slack.sum() * (sizes[largest] / mean if mean else 1)
    indices = np.append(others, largest)
    probs[indices] = _random_step(
        probs[None, indices], np.append(-delta, 1)[None], rng
    )[0]


def round_remaining_units(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Decide all remaining documents, largest first, leaving small ones for the landing phase.

    If a document is too large for the others to compensate for both of its outcomes, matching the
    total word count takes priority over preserving its inclusion probability.
    """
    while len(_undecided_indices(probs)) > _LANDING_SIZE:
        largest, others = _largest_and_others(probs, sizes)
        # Word count to offset if it is excluded or included, and how much the others can absorb.
        required = sizes[largest] * np.array([probs[largest], 1 - probs[largest]])
        capacity = np.array([1 - probs[others], probs[others]]) @ sizes[others]
        if (required <= capacity).all():
            step_largest_unit(probs, sizes, rng)
            continue
        probs[largest] = outcome = (required - capacity).argmin()
        fraction = required[outcome] / max(required[outcome], capacity[outcome])
        probs[others] = _snap_to_bounds(
            probs[others] + fraction * (1 - outcome - probs[others])
        )
    _run_landing_phase(probs, sizes, rng)


def _run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Round the remaining probabilities to 0 or 1, minimising the combined error in both totals."""
    undecided = _undecided_indices(probs)
    if not len(undecided):
        return
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - probs[undecided]
    size_errors = deltas @ sizes[undecided] / max(np.median(sizes[undecided]), 1)
    costs = np.hypot(size_errors, _COUNT_WEIGHT * deltas.sum(axis=1))
    weights = (1 - np.abs(deltas)).prod(axis=1) * (costs <= costs.min() + _EPSILON)
    probs[undecided] = rng.choice(roundings, p=weights / weights.sum())


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _largest_and_others(probs: np.ndarray, sizes: np.ndarray) -> tuple[int, np.ndarray]:
    undecided = _undecided_indices(probs)
    largest_idx = sizes[undecided].argmax()
    return undecided[largest_idx], np.delete(undecided, largest_idx)


def _random_step(
    points: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row randomly forward or backward along its direction to a face of the cube."""
    with np.errstate(divide="ignore"):
        forward = (
            np.where(directions > 0, 1 - points, points) / np.abs(directions)
        ).min(axis=1)
        backward = (
            np.where(directions > 0, points, 1 - points) / np.abs(directions)
        ).min(axis=1)
    steps = np.where(
        rng.random(len(points)) * (forward + backward) < backward, forward, -backward
    )
    return _snap_to_bounds(points + steps[:, None] * directions)


def _snap_to_bounds(probs: np.ndarray) -> np.ndarray:
    return np.where(np.abs(probs - probs.round()) < _EPSILON, probs.round(), probs)
