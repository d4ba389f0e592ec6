"""Forward-backward algorithm for linear-chain conditional random fields (CRFs).

Sequences are batched by concatenation. `scores` has shape (labels, positions), and `starts` flags
the first position of each sequence, including position 0. `transitions[a, b]` is the score of a
transition from label a to label b.
"""

import numpy as np

# Positions are processed in chunks of this length, vectorised across chunks.
_CHUNK_LENGTH = 64


def marginals(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each position, given its full sequence."""
    emissions, forward, backward = _forward_backward(scores, transitions, starts)
    return _normalise(forward * emissions * backward)


def log_likelihood_gradients(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients of the log-likelihood of `labels` w.r.t. `scores` and `transitions`."""
    emissions, forward, backward = _forward_backward(scores, transitions, starts)
    one_hot = (np.arange(len(scores))[:, None] == labels).astype(scores.dtype)
    next_idx = np.flatnonzero(~starts)
    left = (forward * emissions)[:, next_idx - 1]
    right = (emissions * backward)[:, next_idx]
    factors = np.exp(transitions)
    expected_counts = factors * (
        (left / (left * (factors @ right)).sum(axis=0)) @ right.T
    )
    observed_counts = one_hot[:, next_idx - 1] @ one_hot[:, next_idx].T
    return (
        one_hot - _normalise(forward * emissions * backward),
        observed_counts - expected_counts,
    )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    emissions = np.exp(scores - scores.max(axis=0))
    factors = np.exp(transitions)
    ends = np.roll(starts, -1)
    backward = _forward_messages(emissions[:, ::-1], factors, ends[::-1])[:, ::-1]
    return emissions, _forward_messages(emissions, factors.T, starts), backward


def _forward_messages(
    emissions: np.ndarray, factors: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the earlier positions in its sequence.

    A Python loop over all positions would be slow on long texts. Instead, all chunks are processed
    together from an initial guess, then rerun with the previous chunk's outgoing message until the
    boundary messages converge. This matches a single sequential pass and usually takes two
    iterations.
    """
    num_labels, length = emissions.shape
    padding = -length % _CHUNK_LENGTH
    padded = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    step_emissions = (
        padded.reshape(num_labels, -1, _CHUNK_LENGTH).transpose(2, 0, 1).copy()
    )
    is_start = np.pad(starts, (0, padding)).reshape(-1, _CHUNK_LENGTH).T.copy()
    messages = np.empty_like(step_emissions)
    incoming = np.ones_like(step_emissions[0])
    while True:
        message = incoming
        for step in range(_CHUNK_LENGTH):
            messages[step] = np.where(is_start[step], 1, message)
            message = factors @ _normalise(messages[step] * step_emissions[step])
        previous = incoming
        incoming = np.roll(message, 1, axis=1)
        if np.allclose(previous, incoming, rtol=1e-5, atol=0):
            return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
