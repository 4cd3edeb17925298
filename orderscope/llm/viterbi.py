"""Batched Viterbi decoding with a constant penalty for every label change."""

import numpy as np

# Sequences are concatenated and split into chunks of this length, then processed in lockstep.
_CHUNK_LENGTH = 128


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and label of each span on the best paths, ordered by position.

    `scores` holds an integer per position and label, and `offsets` delimits the sequences. A path's
    score is the sum of its scores minus `penalty` per label change. Ties favour keeping the current
    label, then the smaller label.
    """
    is_nonempty = np.diff(offsets) > 0
    seq_starts = offsets[:-1][is_nonempty]
    ends = offsets[1:][is_nonempty]
    is_seq_start = np.zeros(len(scores), bool)
    is_seq_start[seq_starts] = True
    path_scores = _forward_pass(scores, is_seq_start, penalty)

    # A path switches to a label if its previous score trailed the best by more than the penalty.
    is_span_start = is_seq_start[:, None] | np.roll(path_scores < -penalty, 1, axis=0)
    positions = np.arange(len(scores), dtype=np.int32)[:, None]
    last_span_start = np.maximum.accumulate(is_span_start * positions, axis=0)
    span_labels = np.full(len(scores), -1)
    while len(ends):
        labels = path_scores[ends - 1].argmax(axis=1)
        starts = last_span_start[ends - 1, labels]
        span_labels[starts] = labels
        ends = starts[~is_seq_start[starts]]
    starts = np.flatnonzero(span_labels >= 0)
    return starts, span_labels[starts]


def _forward_pass(
    scores: np.ndarray, is_seq_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score per position and label, relative to that position's maximum.

    Each chunk starts from a zero state and is recomputed whenever the previous chunk's final state
    differs from its initial state. The result is exact, and usually converges in two passes because
    the effect of the initial state fades quickly.
    """
    length, num_labels = scores.shape
    padding = -length % _CHUNK_LENGTH
    chunks = np.pad(scores, ((0, padding), (0, 0))).reshape(
        -1, _CHUNK_LENGTH, num_labels
    )
    carry_mask = np.pad(~is_seq_start, (0, padding)).reshape(-1, _CHUNK_LENGTH)
    path_scores = np.zeros_like(chunks)
    initial_states = np.zeros_like(chunks[:, 0])
    stale_ids = np.arange(len(chunks))
    while len(stale_ids):
        trellis = chunks[stale_ids].transpose(1, 2, 0).copy()
        state = initial_states[stale_ids].T
        for step_scores, step_mask in zip(trellis, carry_mask[stale_ids].T):
            step_scores += state * step_mask
            step_scores -= step_scores.max(axis=0)
            state = np.maximum(step_scores, -penalty)
        path_scores[stale_ids] = trellis.transpose(2, 0, 1)
        final_states = np.maximum(path_scores[:-1, -1], -penalty)
        stale_ids = 1 + np.flatnonzero((final_states != initial_states[1:]).any(axis=1))
        initial_states[1:] = final_states
    return path_scores.reshape(-1, num_labels)[:length]
