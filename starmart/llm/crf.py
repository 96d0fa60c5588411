"""A linear-chain conditional random field (CRF) that detects secrets with begin/inside/outside (BIO) tagging.

A token is a run of the characters used in secret keys, a run of non-ASCII characters, or any other single non-blank
character. Its emission score for a tag sums the weights of its own shape and spelling features, those of the
neighbouring tokens, and those of the file type. A secret may span several tokens, but never whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm import arrays
from starmart.llm.optimizer import Adam

OUTSIDE, BEGIN, INSIDE = range(3)

_CONTEXT_OFFSETS = range(-4, 3)
_FORBIDDEN_SCORE = -1e4

_KEY_BYTES = arrays.LOWER_CASE + arrays.UPPER_CASE + arrays.DIGITS + b"_+/-"
_SINGLE_BYTE_CLASS = 3
_BYTE_CLASSES = [
    (bytes(range(128)), _SINGLE_BYTE_CLASS),
    (b" \t\x0b\x0c\r", 0),
    (_KEY_BYTES, 1),
    (arrays.NON_ASCII, 2),
]

_LENGTH_BUCKETS = (2, 3, 5, 8, 12, 16, 20, 28, 36, 48, 64)

# Context feature cardinalities: attached to the previous token, attached to the next token, long token,
# code punctuation ratio (3 buckets), line length (3 buckets).
_CONTEXTS = (2, 2, 2, 3, 3)

_MIN_OCCURRENCES = 3


class TrainingExample(NamedTuple):
    """A training text with the byte ranges of its secrets."""

    text: bytes
    secrets: Sequence[tuple[int, int]]


class TokenBatch:
    """The tokens of a batch of texts and their model features."""

    def __init__(self, texts: pa.Array):
        content, self.text_offsets = arrays.flatten(texts)
        classes = arrays.classify_bytes(content, _BYTE_CLASSES)
        words = arrays.split_words(
            content,
            self.text_offsets,
            classes > 0,
            (classes == _SINGLE_BYTE_CLASS) | (classes != np.roll(classes, 1)),
        )
        distinct_tokens, self.codes, self.offsets, self.starts = words
        self.features, lengths = _extract_spelling_features(distinct_tokens)
        self.text = arrays.get_parent_indices(self.offsets)
        self.ends = self.starts + lengths[self.codes]

        first_bytes = content[self.starts]
        self.line_ends = first_bytes == ord("\n")
        is_attached = np.zeros(len(self.codes) + 1, bool)
        is_attached[1:-1] = (
            (self.ends[:-1] == self.starts[1:])
            & ~self.line_ends[:-1]
            & ~self.line_ends[1:]
        )
        is_attached[self.offsets] = False
        self.attached = is_attached[:-1]

        token_counts = np.maximum(np.diff(self.offsets), 1)
        punct_ratio = (
            arrays.segment_sum(arrays.is_in(first_bytes, b"=:{}\"'"), self.offsets)
            / token_counts
        )
        line_length = token_counts / (
            arrays.segment_sum(self.line_ends, self.offsets) + 1
        )
        file_features = (
            np.digitize(punct_ratio, (0.02, 0.15))[self.text],
            np.digitize(line_length, (4, 12))[self.text],
        )
        is_long = (lengths >= 16)[self.codes]
        self.contexts = np.ravel_multi_index(
            (self.attached, is_attached[1:], is_long, *file_features), _CONTEXTS
        )

    def neighbours(self, distance: int) -> np.ndarray:
        """Return the code of each token's neighbour at ``distance``, padding with the last code + 1 outside its text."""
        codes = np.roll(self.codes, -distance)
        for step in range(abs(distance)):
            edge_indices = (
                self.offsets[1:] - 1 - step
                if distance > 0
                else self.offsets[:-1] + step
            )
            codes[edge_indices[np.diff(self.offsets) > step]] = len(self.features) - 1
        return codes


@dataclass(frozen=True)
class CrfTagger:
    """A CRF with emission weights for ``BEGIN`` and ``INSIDE`` relative to ``OUTSIDE``, and transition weights.

    ``spelling`` is indexed by neighbour distance and feature. Its last row, for unknown features, is zero.
    """

    features: np.ndarray
    spelling: np.ndarray
    context: np.ndarray
    transitions: np.ndarray

    def find(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """Return the byte ranges of the secrets in each text, according to its most likely tag sequence."""
        tokens = TokenBatch(texts)
        tags = np.append(self.decode(tokens), OUTSIDE)
        first_tokens = np.flatnonzero(tags == BEGIN)
        last_tokens = np.flatnonzero((tags[:-1] != OUTSIDE) & (tags[1:] != INSIDE))
        spans = [[] for _ in range(len(texts))]
        for text_idx, start, end in zip(
            tokens.text[first_tokens],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ):
            spans[text_idx].append(
                (
                    int(start - tokens.text_offsets[text_idx]),
                    int(end - tokens.text_offsets[text_idx]),
                )
            )
        return spans

    def decode(self, tokens: TokenBatch) -> np.ndarray:
        """Return the exact highest-scoring tag sequence for each text.

        On the best path, retagging a secret's last token as ``OUTSIDE`` cannot improve the score. If no token in a
        run of attached tokens meets that condition for any neighbouring tags, the whole run is ``OUTSIDE`` and is
        pruned before Viterbi decoding.
        """
        scores = self.scores(tokens)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0) + (
            transitions - transitions[OUTSIDE]
        )[:, :INSIDE].max(axis=1)
        may_end = (scores[:, BEGIN] >= -max_gain[BEGIN]) | (
            scores[:, INSIDE] >= -max_gain[INSIDE]
        )
        run_ids = np.cumsum(~tokens.attached)
        candidates = np.flatnonzero(np.isin(run_ids, run_ids[may_end], kind="table"))
        tags = np.full(len(scores), OUTSIDE)
        segment_offsets = arrays.get_run_offsets(
            candidates - np.arange(len(candidates)), tokens.text[candidates]
        )
        for segment in np.split(candidates, segment_offsets[1:-1]):
            tags[segment] = viterbi(scores[segment], transitions)
        return tags

    def scores(self, tokens: TokenBatch) -> np.ndarray:
        """Return the emission score of each token for each tag."""
        return self._scores(tokens, self._rows(tokens))

    def _rows(self, tokens: TokenBatch) -> np.ndarray:
        rows = np.searchsorted(self.features, tokens.features)
        return np.where(
            np.append(self.features, -1)[rows] == tokens.features,
            rows,
            len(self.features),
        ).T

    def _scores(self, tokens: TokenBatch, feature_rows: np.ndarray) -> np.ndarray:
        total = self.context.take(tokens.contexts, axis=0)
        for weights, distance in zip(self.spelling, _CONTEXT_OFFSETS):
            total += (
                weights.take(feature_rows, axis=0)
                .sum(axis=0)
                .take(tokens.neighbours(distance), axis=0)
            )
        begin, inside = total.T
        masked = np.where(tokens.line_ends, _FORBIDDEN_SCORE, begin), np.where(
            tokens.attached, inside, _FORBIDDEN_SCORE
        )
        return np.column_stack([np.zeros_like(begin), *masked])


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the best tag sequence for a segment of tokens that is preceded and followed by ``OUTSIDE``."""
    best_scores = np.where(np.arange(3) == OUTSIDE, 0, -np.inf)
    backpointers = []
    for token_scores in scores:
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + token_scores
    tags = [int((best_scores + transitions[:, OUTSIDE]).argmax())]
    for backpointer in reversed(backpointers):
        tags.append(int(backpointer[tags[-1]]))
    return tags[-2::-1]


def train_tagger(
    examples: Sequence[TrainingExample],
    epochs: int = 8,
    batch_size: int = 250,
    l2_penalty: float = 1e-4,
) -> CrfTagger:
    """Train a tagger by maximising the conditional likelihood of the examples' tags, with L2 regularisation."""
    batches = [
        _tokenize_and_tag(examples[start : start + batch_size])
        for start in range(0, len(examples), batch_size)
    ]
    observed_features = np.concatenate(
        [tokens.features[tokens.neighbours(1)].ravel() for tokens, _ in batches]
    )
    features, counts = np.unique(observed_features, return_counts=True)
    features = features[counts >= _MIN_OCCURRENCES]
    shapes = (
        (len(_CONTEXT_OFFSETS), len(features) + 1, 2),
        (np.prod(_CONTEXTS), 2),
        (3, 3),
    )
    weights = [np.zeros(shape, np.float32) for shape in shapes]
    tagger = CrfTagger(features, *weights)
    optimizer = Adam(weights)
    prepared = [(tokens, tagger._rows(tokens), tags) for tokens, tags in batches]
    for epoch in range(epochs):
        for batch in prepared:
            gradients = [
                grad / batch_size + l2_penalty * weight
                for grad, weight in zip(_compute_gradients(tagger, *batch), weights)
            ]
            optimizer.step(gradients, 0.15 * (1 - epoch / epochs))
    return tagger


def _tokenize_and_tag(
    examples: Sequence[TrainingExample],
) -> tuple[TokenBatch, np.ndarray]:
    tokens = TokenBatch(pa.array([example.text for example in examples], pa.binary()))
    tags = np.full(len(tokens.codes), OUTSIDE)
    for example, offset in zip(examples, tokens.text_offsets):
        for start, end in example.secrets:
            first_token = np.searchsorted(tokens.ends, offset + start, side="right")
            tags[first_token : np.searchsorted(tokens.starts, offset + end)] = INSIDE
            tags[first_token] = BEGIN
    return tokens, tags


def _compute_gradients(
    tagger: CrfTagger, tokens: TokenBatch, feature_rows: np.ndarray, tags: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the negative log-likelihood: expected minus observed feature counts."""

    def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.column_stack(
            [np.bincount(indices, column, size) for column in values.T]
        )

    # Stack the texts into one batch, padded at both ends with positions that can only be tagged OUTSIDE.
    positions = np.arange(len(tags)) - tokens.offsets[tokens.text] + 1
    scores = np.tile(
        [0, _FORBIDDEN_SCORE, _FORBIDDEN_SCORE],
        (positions.max() + 2, len(tokens.offsets) - 1, 1),
    )
    true_tags = np.full(scores.shape[:2], OUTSIDE)
    scores[positions, tokens.text], true_tags[positions, tokens.text] = (
        tagger._scores(tokens, feature_rows),
        tags,
    )
    marginals, expected_transitions = _forward_backward(scores, tagger.transitions)

    error = (marginals - np.eye(3)[true_tags])[positions, tokens.text, BEGIN:]
    spelling_grads = np.zeros(tagger.spelling.shape)
    for gradient, distance in zip(spelling_grads, _CONTEXT_OFFSETS):
        token_errors = sum_by_index(
            tokens.neighbours(distance), error, feature_rows.shape[1]
        )
        gradient[:-1] = sum_by_index(
            feature_rows.ravel(),
            np.tile(token_errors, (len(feature_rows), 1)),
            len(gradient),
        )[:-1]
    true_transitions = np.bincount(
        (true_tags[:-1] * 3 + true_tags[1:]).ravel(), minlength=9
    ).reshape(3, 3)
    return [
        spelling_grads,
        sum_by_index(tokens.contexts, error, len(tagger.context)),
        expected_transitions - true_transitions,
    ]


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tag marginals and expected transition counts for scores indexed by position, text and tag."""
    potentials = np.exp(scores - scores.max(axis=2, keepdims=True))
    transition_potentials = np.exp(transitions.astype(np.float64))
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.ones((*potentials.shape[:2], 1))
    for position in range(1, len(potentials)):
        forward[position] *= forward[position - 1] @ transition_potentials
        scales[position] = forward[position].sum(axis=1, keepdims=True)
        forward[position] /= scales[position]
    potentials /= scales
    for position in range(len(potentials) - 1, 0, -1):
        backward[position - 1] = (
            potentials[position] * backward[position]
        ) @ transition_potentials.T
    return forward * backward, transition_potentials * (
        forward[:-1].reshape(-1, 3).T @ (potentials * backward)[1:].reshape(-1, 3)
    )


def _extract_spelling_features(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature ids (one row per distinct token, plus a final padding row) and the token lengths."""
    content, offsets = arrays.flatten(tokens)
    starts, lengths = offsets[:-1], np.diff(offsets)
    charsets = [
        arrays.LOWER_CASE,
        arrays.UPPER_CASE,
        arrays.DIGITS,
        b"_",
        b"-",
        b"+/",
        arrays.NON_ASCII,
    ]
    byte_classes = arrays.classify_bytes(
        content, [(charset, 1 << bit) for bit, charset in enumerate(charsets)]
    )
    class_changes = byte_classes != np.roll(byte_classes, 1)
    class_changes[starts] = False
    lowercased = content | (byte_classes & 2) << 4

    def pack_bytes(data: np.ndarray, positions: Sequence[int]) -> np.ndarray:
        """Pack each token's bytes at ``positions`` into one integer. Negative positions count from the end."""
        packed = np.zeros(len(lengths), np.int64)
        for position in positions:
            idx = starts + position if position >= 0 else offsets[1:] + position
            packed = packed << 8 | np.where(
                (starts <= idx) & (idx < offsets[1:]), data.take(idx, mode="clip"), 0
            )
        return packed

    length_bucket = np.digitize(lengths, _LENGTH_BUCKETS)
    class_mask = np.bitwise_or.reduceat(byte_classes, starts).astype(np.int64)
    is_hex = (
        arrays.segment_sum(arrays.is_in(content, b"0123456789abcdefABCDEF"), offsets)
        == lengths
    )
    approx_distinct_bytes = np.bitwise_count(
        np.bitwise_or.reduceat(np.uint64(1) << (content & 63), starts)
    )
    values = [
        length_bucket * 2 + is_hex,
        class_mask * 16 + length_bucket // 2,
        (8 * arrays.segment_sum(class_changes, offsets) // lengths) * 16
        + length_bucket // 3,
        np.digitize(approx_distinct_bytes, (3, 6, 11, 17, 24)) * 16
        + length_bucket // 3,
        pack_bytes(content, range(3)) * 2 + (lengths >= 16),
        pack_bytes(lowercased, range(-3, 0)),
        pack_bytes(lowercased, range(-6, 0)),
    ]
    features = np.column_stack(
        [value * 8 + feature_type for feature_type, value in enumerate(values, 1)]
    )
    return np.vstack([features, np.zeros(len(values), np.int64)]), lengths
