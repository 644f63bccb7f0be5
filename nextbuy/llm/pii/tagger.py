"""A linear-chain conditional random field (Lafferty et al., 2001) that tags spans by word shape and context.

Tags use BIO encoding: 0 is outside any span, ``2k + 1`` begins a span of kind ``k`` and ``2k + 2`` continues it.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from nextbuy.llm.batches import sizes_to_offsets, batch_slices
from nextbuy.llm.pii.chain import forward_backward, viterbi
from nextbuy.llm.pii.word_shapes import Tokens, tokenise
from nextbuy.sources.workspace import collect_at_most

MAX_EXAMPLES = 20_000

# Each feature is an (attribute, relative token position) pair.
_FEATURES = (
    *[
        (attribute, 0)
        for attribute in ("word", "prefix", "full_shape", "shape", "build", "follower")
    ],
    *[("word", distance) for distance in (-2, -1, 1, 2)],
    *[
        (attribute, distance)
        for attribute in ("full_shape", "shape")
        for distance in (-1, 1)
    ],
    ("follower", -1),
)
# The first two rows of a weight table are for padding and out-of-vocabulary values; the vocabulary follows.
_BEYOND_LINE, _UNKNOWN = 0, 1
_INVALID_TRANSITION_SCORE = -500.0
# Over a token pair, two paths differ by at most twelve additions, each with up to half an epsilon of rounding error.
_ROUNDING_PER_PIECE = 8 * np.finfo(np.float32).eps
_MIN_OCCURRENCES = 4
_ITERATIONS = 50
_LEARNING_RATE = 0.25
_L2 = 0.05
_TOKENS_PER_BATCH = 1 << 18
_TOKENS_PER_LINE_STEP = 16
# Sized so that a block's scores stay in the CPU cache between passes.
_TOKENS_PER_BLOCK = 1 << 12


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF: span kinds, a vocabulary per attribute, a weight table per feature and transition scores."""

    kinds: tuple[str, ...]
    known: dict[str, pa.Array]
    weights: tuple[np.ndarray, ...]
    transitions: np.ndarray

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return ``(text index, kind, start, end)`` for each predicted span. Offsets are in code points."""
        tokens = tokenise(texts)
        tags = self._decode(tokens)
        tagged_indices = np.flatnonzero(tags)
        if not len(tagged_indices):
            return iter(())
        kind_ids = (tags[tagged_indices] - 1) // 2
        is_begin = tags[tagged_indices] % 2 == 1
        first = tagged_indices[is_begin]
        last = tagged_indices[np.append(is_begin[1:], True)]
        text_indices = np.searchsorted(tokens.words.offsets, first, side="right") - 1
        starts, ends = tokens.code_points(
            np.array([tokens.words.starts[first], tokens.words.ends[last]]),
            text_indices,
        )
        return zip(
            text_indices.tolist(),
            [self.kinds[k] for k in kind_ids[is_begin]],
            starts.tolist(),
            ends.tolist(),
        )

    def _decode(self, tokens: Tokens) -> np.ndarray:
        codes = _encode_attributes(tokens, self.known)
        tags = [np.empty(0, np.int64)]
        for batch in batch_slices(
            np.diff(tokens.line_offsets) + _TOKENS_PER_LINE_STEP, _TOKENS_PER_BATCH
        ):
            tags.append(
                self._decode_lines(
                    codes, tokens.line_offsets[batch.start : batch.stop + 1]
                )
            )
        return np.concatenate(tags)

    def _decode_lines(
        self, codes: dict[str, np.ndarray], offsets: np.ndarray
    ) -> np.ndarray:
        """Compute emission scores for all tokens, then run Viterbi only on lines that may contain a span."""
        emissions = _compute_emissions(
            self.weights, _build_feature_indices(codes, offsets), offsets - offsets[0]
        )
        is_candidate = _may_contain_spans(
            emissions, self.transitions, offsets - offsets[0]
        )
        lengths = np.diff(offsets)
        token_mask = np.repeat(is_candidate, lengths)
        emissions = emissions[token_mask]
        tags = np.zeros(len(token_mask), np.int64)
        tags[token_mask] = viterbi(
            emissions, self.transitions, sizes_to_offsets(lengths[is_candidate])
        )
        return tags


def train_tagger(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanTagger:
    """Fit the CRF by L2-regularised maximum likelihood on ``text`` labelled with ``spans`` of ``(kind, start, end)``.

    Rows are collected to the driver, so more than ``max_examples`` raises an error. Null texts are skipped, and
    null ``spans`` are treated as empty.
    """
    rows = collect_at_most(
        labelled_df.select("text", "spans").dropna(subset="text"),
        max_examples,
        "labelled sentences",
    )
    rows.sort(key=str)
    kinds = tuple(sorted({span.kind for row in rows for span in row.spans or ()}))
    tokens = tokenise(pa.array([*(row.text for row in rows), ""]))
    vocabularies = {
        name: _build_vocabulary(values[indices])
        for name, (values, indices) in tokens.attributes.items()
    }
    features = _build_feature_indices(
        _encode_attributes(tokens, vocabularies), tokens.line_offsets
    )
    gold_tags = _build_gold_tags(tokens, rows, kinds)

    n_tags = 2 * len(kinds) + 1
    weights = [
        np.zeros((len(vocabularies[name]) + 2, n_tags), np.float32)
        for name, _ in _FEATURES
    ]
    transitions = np.zeros((n_tags, n_tags), np.float32)
    gold_transition_counts = np.zeros((n_tags, n_tags))
    line_offsets = tokens.line_offsets
    constraints = _build_transition_constraints(n_tags)
    non_start_indices = np.setdiff1d(np.arange(len(gold_tags)), line_offsets)
    np.add.at(
        gold_transition_counts,
        (gold_tags[non_start_indices - 1], gold_tags[non_start_indices]),
        1,
    )

    def compute_gradients() -> list[np.ndarray]:
        residuals, expected_transition_counts = forward_backward(
            _compute_emissions(weights, features, line_offsets),
            transitions + constraints,
            line_offsets,
        )
        residuals[np.arange(len(gold_tags)), gold_tags] -= 1
        residuals_by_tag = np.ascontiguousarray(residuals.T)
        weight_gradients = [
            np.column_stack(
                [np.bincount(codes, row, len(table)) for row in residuals_by_tag]
            )
            for table, codes in zip(weights, features)
        ]
        return [*weight_gradients, expected_transition_counts - gold_transition_counts]

    _run_adam([*weights, transitions], compute_gradients)
    return SpanTagger(kinds, vocabularies, tuple(weights), transitions + constraints)


def _build_transition_constraints(n_tags: int) -> np.ndarray:
    """Build penalties that only allow an inside tag after a begin or inside tag of the same kind."""
    prev_tag, next_tag = np.indices((n_tags, n_tags))
    is_inside = (next_tag > 0) & (next_tag % 2 == 0)
    return np.where(
        is_inside & (prev_tag != next_tag) & (prev_tag != next_tag - 1),
        _INVALID_TRANSITION_SCORE,
        0,
    ).astype(np.float32)


def _run_adam(
    params: Sequence[np.ndarray], gradient_fn: Callable[[], list[np.ndarray]]
) -> None:
    """Optimise ``params`` in place using full-batch Adam (Kingma and Ba, 2015) with an L2 penalty."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, _ITERATIONS + 1):
        for param, gradient, m, v in zip(
            params, gradient_fn(), first_moments, second_moments
        ):
            gradient = gradient + _L2 * param
            m += 0.2 * (gradient - m)
            v += 0.1 * (gradient**2 - v)
            param -= (
                _LEARNING_RATE
                * m
                / (1 - 0.8**step)
                / (np.sqrt(v / (1 - 0.9**step)) + 0.1)
            )


def _build_vocabulary(values: np.ndarray) -> pa.Array:
    """Build a vocabulary without rare values, so that the model learns weights for out-of-vocabulary tokens."""
    distinct, counts = np.unique(values, return_counts=True)
    return pa.array(distinct[counts >= _MIN_OCCURRENCES])


def _encode_attributes(
    tokens: Tokens, vocabularies: dict[str, pa.Array]
) -> dict[str, np.ndarray]:
    return {
        name: pc.index_in(values, vocabularies[name]).fill_null(-1).to_numpy()[indices]
        + (1 + _UNKNOWN)
        for name, (values, indices) in tokens.attributes.items()
    }


def _build_feature_indices(
    codes: dict[str, np.ndarray], offsets: np.ndarray
) -> list[np.ndarray]:
    """Return, for each feature, the weight table row index of every token in the given lines."""
    token_slice = slice(offsets[0], offsets[-1])
    line_offsets = offsets - offsets[0]
    return [
        _shift_codes(codes[name][token_slice], distance, line_offsets)
        for name, distance in _FEATURES
    ]


def _shift_codes(codes: np.ndarray, distance: int, offsets: np.ndarray) -> np.ndarray:
    """Return the code ``distance`` positions from each token, padding at line boundaries."""
    step, boundaries = (1, offsets[:-1]) if distance < 0 else (-1, offsets[1:] - 1)
    for _ in range(abs(distance)):
        codes = np.roll(codes, step)
        codes[boundaries] = _BEYOND_LINE
    return codes


def _compute_emissions(
    weights: Sequence[np.ndarray], features: Sequence[np.ndarray], offsets: np.ndarray
) -> np.ndarray:
    emissions = weights[0].take(features[0], axis=0)
    for start in range(0, len(emissions), _TOKENS_PER_BLOCK):
        block = slice(start, start + _TOKENS_PER_BLOCK)
        for table, codes in zip(weights[1:], features[1:]):
            emissions[block] += table.take(codes[block], axis=0)
    emissions[offsets[:-1], 2::2] = _INVALID_TRANSITION_SCORE
    return emissions


def _may_contain_spans(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask that is False for lines whose best path is guaranteed to contain no span.

    A span on the best path outscores tagging its tokens as outside. Working back from its end, it splits into token
    pairs and possibly a single first token, so at least one of these segments also has a positive gain. To bound
    that gain from above, each tag is given its best incoming transition score, and each begin tag also the best
    score for leaving the span. If no segment's bound is positive, the line has no span.
    """
    transition_gains = np.maximum(transitions - transitions[0, 0], 0)
    transition_bounds = transition_gains.max(axis=0)
    transition_bounds[1::2] += np.maximum(
        transition_gains[1::2, 0], transition_gains[2::2, 0]
    )
    max_segment_gain = np.empty(len(emissions), emissions.dtype)
    for start in range(0, len(emissions), _TOKENS_PER_BLOCK):
        # Include one extra token to cover the pair that crosses the block boundary.
        block = slice(start, start + _TOKENS_PER_BLOCK + 1)
        scores = np.ascontiguousarray(emissions[block].T)
        gains = scores - scores[0] + transition_bounds[:, None]
        begin_gains = gains[1::2]
        inside_gains = gains[2::2]
        pair_gains = np.maximum(begin_gains, inside_gains)[:, :-1] + inside_gains[:, 1:]
        max_pair_gain = np.append(pair_gains.max(axis=0, initial=-np.inf), -np.inf)
        max_segment_gain[block] = np.maximum(
            begin_gains.max(axis=0, initial=-np.inf), max_pair_gain
        )

    # Rounding error in Viterbi's running sums grows with line length. Lines within that tolerance are still decoded.
    score_bounds = np.add.reduceat(
        abs(emissions[:, 0]) + abs(transitions[0, 0]), offsets[:-1]
    ) + 2 * abs(_INVALID_TRANSITION_SCORE)
    return (
        np.maximum.reduceat(max_segment_gain, offsets[:-1])
        >= -_ROUNDING_PER_PIECE * score_bounds
    )


def _build_gold_tags(
    tokens: Tokens, rows: Sequence[Row], kinds: Sequence[str]
) -> np.ndarray:
    words = tokens.words
    starts, ends = tokens.code_points(
        np.array([words.starts, words.ends]), words.owners
    )
    tags = np.zeros(len(starts), np.int64)
    for row, first, stop in zip(rows, words.offsets, words.offsets[1:]):
        for span in row.spans or ():
            token_indices = first + np.flatnonzero(
                (starts[first:stop] < span.end) & (ends[first:stop] > span.start)
            )
            tags[token_indices] = 2 * kinds.index(span.kind) + 2
            tags[token_indices[:1]] -= 1
    return tags
