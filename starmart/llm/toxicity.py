"""Toxicity classifier: mean-pooled subword embeddings followed by a linear softmax layer.

A word's subwords are the word itself and its character n-grams, including boundary markers. An unseen misspelling
shares most of its n-grams with the intended word, so it gets a similar embedding.

Pooling over a long text would let clean content dilute toxic content. Each text is therefore split into overlapping
passages, each passage is scored as a bag of subwords, and the text takes the maximum passage score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm import arrays
from starmart.llm.arrays import WordBatch
from starmart.llm.labels import LabelledSample, collect_bounded_sample, clean_labels
from starmart.llm.optimizer import Adam
from starmart.llm.tasks import apply_arrow_udf, sanitise_text

_WORD_BYTES = arrays.LOWER_CASE + arrays.DIGITS + arrays.NON_ASCII
_NGRAM_LENGTHS = range(3, 8)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Minimum between-class frequency ratio and log-likelihood ratio for a subword to enter the vocabulary.
_LEAST_CONTRAST, _LEAST_EVIDENCE = 4, 6

# Smoothing term added to the pooling denominator so that a single word cannot dominate a very short text.
_BLANK_SUBWORDS = 200

# Sliding window size in words, with 50% overlap. Shorter texts form a single passage.
_PASSAGE_WORDS = 256

# Scale means to a rate per thousand subwords to keep the weights near 1.
_SCALE = 1000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``most_rows`` and ``most_bytes`` limit the sample collected for each class."""

    most_rows: int = 4000
    most_bytes: int = 8 * 2**20
    dimensions: int = 16
    rounds: int = 2
    steps: int = 300
    batch_rows: int = 256
    learning_rate: float = 0.03
    sparsity: float = 0.002
    dropout: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier weights. ``vocabulary`` holds subword hashes; out-of-vocabulary subwords map to the zero vector."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the maximum toxic-class probability across each text's passages."""
        passages = _PassageBatch(_tokenize_words(texts), self.vocabulary)
        max_margins = np.maximum.reduceat(self.margins(passages), passages.offsets[:-1])
        return pa.array(np.exp(-np.logaddexp(0, -max_margins)))

    def margins(self, passages: _PassageBatch) -> np.ndarray:
        """Return each passage's log odds. Both layers are linear, so embeddings are projected before pooling."""
        return (
            passages.means(self.embeddings @ (self.output[:, 1] - self.output[:, 0]))
            + self.bias[1]
            - self.bias[0]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit the model on a bounded sample of ``docs`` labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    Text is the only feature. If either class has no examples, the model predicts a constant score.
    """
    return train(
        collect_bounded_sample(
            docs, clean_labels(labels, label_col), config.most_rows, config.most_bytes
        ),
        config,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add each full text's toxicity score (0 to 1) as ``output_col``, replacing any existing column of that name.

    Null and empty texts get the bias-only score. Identical texts get identical scores, duplicate rows are
    preserved, and empty input produces empty output.
    """
    return docs.withColumn(
        output_col,
        apply_arrow_udf(
            docs.sparkSession, model.score, sanitise_text(text_col), "double"
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, leaving the columns unchanged."""
    return docs.filter(
        apply_arrow_udf(
            docs.sparkSession, model.score, sanitise_text(text_col), "double"
        )
        < threshold
    )


def train(
    sample: LabelledSample, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Jointly train the embeddings and the softmax layer.

    Labels apply to whole texts, so each round selects one passage per text (multiple-instance learning). The first
    round uses the passage densest in toxic-class subwords; later rounds use the one the current model scores highest.
    """
    class_indices = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        counts = np.array([len(indices) + 1 for indices in class_indices]) + [1, 0]
        return ToxicityModel(
            np.zeros(0, np.uint64), np.zeros((0, 1)), np.zeros((1, 2)), np.log(counts)
        )
    words = _tokenize_words(sample.texts)
    vocabulary, is_toxic_subword = _rank_discriminative_subwords(words, sample.labels)
    passages = _PassageBatch(words, vocabulary)

    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (len(vocabulary), config.dimensions)).astype(
        np.float32
    )
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    model = ToxicityModel(vocabulary, embeddings, output, np.zeros(2, np.float32))
    for round_index in range(config.rounds):
        passage_scores = (
            model.margins(passages) if round_index else passages.means(is_toxic_subword)
        )
        _optimise_weights(
            model,
            passages.bags(passages.worst(passage_scores)),
            class_indices,
            rng,
            config,
        )
    return ToxicityModel(
        vocabulary,
        *(weights.astype(np.float64) for weights in (embeddings, output, model.bias)),
    )


def _optimise_weights(
    model: ToxicityModel,
    bags: list[_SubwordBag],
    class_indices: list[np.ndarray],
    rng: np.random.Generator,
    config: TrainingConfig,
) -> None:
    """Update the model's weights in place with Adam, using class-balanced batches sampled from ``class_indices``.

    A group lasso penalty drives most embeddings towards zero. Only a few words indicate toxicity, and without the
    penalty the model would overfit to the rest. Subword dropout simulates misspellings and spreads each word's
    signal across all of its n-grams.
    """
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    optimizer = Adam([embeddings, output, bias])
    targets = np.repeat(np.eye(2, dtype=np.float32), config.batch_rows // 2, axis=0)
    for step in range(config.steps):
        batch = [
            bags[text_id]
            for indices in class_indices
            for text_id in rng.choice(indices, len(targets) // 2)
        ]
        bag_ids = np.repeat(np.arange(len(batch)), [len(bag.rows) for bag in batch])
        vocab_ids, weights = map(np.concatenate, zip(*batch))
        dropout_draws = np.concatenate(
            [rng.random(len(embeddings), np.float32)[bag.rows] for bag in batch]
        )
        weights *= (dropout_draws >= config.dropout) / np.float32(1 - config.dropout)
        logits = (
            _sparse_dense_matmul(
                bag_ids, vocab_ids, weights, embeddings @ output, len(batch)
            )
            + bias
        )
        logit_grad = (
            np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            - targets
        ) / len(targets)
        subword_grad = _sparse_dense_matmul(
            vocab_ids, bag_ids, weights, logit_grad, len(embeddings)
        )
        penalty_grad = embeddings / (
            np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-3
        )
        gradients = [
            subword_grad @ output.T + config.sparsity * penalty_grad,
            embeddings.T @ subword_grad + config.sparsity * output,
            logit_grad.sum(axis=0),
        ]
        optimizer.step(gradients, config.learning_rate * (1 - step / config.steps))


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix (``rows``, ``columns``, ``values``) with ``num_rows`` rows by ``dense``."""
    return np.stack(
        [np.bincount(rows, values * vector[columns], num_rows) for vector in dense.T],
        axis=1,
    ).astype(np.float32)


class _SubwordBag(NamedTuple):
    """A passage's vocabulary indices (``rows``) and their mean-pooling ``weights``."""

    rows: np.ndarray
    weights: np.ndarray


class _PassageBatch:
    """Passages from a batch of texts, as bags of subwords. ``offsets`` groups them by text, at least one per text.

    The term frequency of an in-vocabulary word saturates at 2 within a passage. This prevents false positives from
    repeating a harmless word that shares an n-gram with a toxic one.
    """

    def __init__(self, words: WordBatch, vocabulary: np.ndarray):
        lengths = np.diff(words.offsets)
        stride = _PASSAGE_WORDS // 2
        last_starts = np.maximum(lengths - _PASSAGE_WORDS, 0)
        self.offsets = arrays.lengths_to_offsets(-(-last_starts // stride) + 1)
        text_ids = arrays.get_parent_indices(self.offsets)
        starts = words.offsets[text_ids] + np.minimum(
            arrays.get_local_indices(self.offsets) * stride, last_starts[text_ids]
        )
        ends = starts + np.minimum(lengths, _PASSAGE_WORDS)[text_ids]

        self._word, self._row, subword_counts = _lookup_subwords(
            words.distinct, vocabulary
        )
        self._word_count = len(subword_counts)
        known_positions = np.flatnonzero(
            (np.bincount(self._word, minlength=len(subword_counts)) > 0)[words.codes]
        )
        known_starts, known_ends = np.searchsorted(known_positions, [starts, ends])
        offsets = arrays.lengths_to_offsets(known_ends - known_starts)
        codes = words.codes[
            known_positions[
                known_starts[arrays.get_parent_indices(offsets)]
                + arrays.get_local_indices(offsets)
            ]
        ]
        passage_ids, self._codes, term_freqs = _count_codes(codes, offsets)
        self._code_offsets = np.searchsorted(passage_ids, np.arange(len(offsets)))

        saturated_freqs = 2 * term_freqs / (term_freqs + 1)
        subword_offsets = arrays.lengths_to_offsets(subword_counts[words.codes])
        discounts = arrays.segment_sum(
            (term_freqs - saturated_freqs) * subword_counts[self._codes],
            self._code_offsets,
        )
        effective_sizes = (
            subword_offsets[ends]
            - subword_offsets[starts]
            - discounts
            + _BLANK_SUBWORDS
        )
        self._weights = saturated_freqs * _SCALE / effective_sizes[passage_ids]

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return each passage's weighted mean of ``values``, which holds one value per vocabulary entry."""
        word_sums = np.bincount(self._word, values[self._row], self._word_count)
        return arrays.segment_sum(
            word_sums[self._codes] * self._weights, self._code_offsets
        )

    def worst(self, margins: np.ndarray) -> np.ndarray:
        """Return the index of the highest-margin passage for each text."""
        return np.lexsort((-margins, arrays.get_parent_indices(self.offsets)))[
            self.offsets[:-1]
        ]

    def bags(self, passage_ids: np.ndarray) -> list[_SubwordBag]:
        """Build a sparse subword bag for each given passage. Bag size scales with the passage, not the vocabulary."""
        word_offsets = arrays.lengths_to_offsets(
            np.bincount(self._word, minlength=self._word_count)
        )
        vocab_ids_by_word = arrays.unflatten(
            self._row[np.argsort(self._word, kind="stable")], word_offsets
        )
        bags = []
        for passage_id in passage_ids:
            span = slice(*self._code_offsets[passage_id : passage_id + 2])
            vocab_ids, offsets = arrays.flatten(
                vocab_ids_by_word.take(self._codes[span]), self._row.dtype
            )
            unique_ids, inverse = np.unique(vocab_ids, return_inverse=True)
            weights = np.bincount(
                inverse, self._weights[span][arrays.get_parent_indices(offsets)]
            )
            bags.append(_SubwordBag(unique_ids, weights.astype(np.float32)))
        return bags


def _tokenize_words(texts: pa.Array) -> WordBatch:
    content, offsets = arrays.flatten(pc.utf8_lower(texts))
    return arrays.split_words(content, offsets, arrays.is_in(content, _WORD_BYTES))


def _iter_subword_hashes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, subword hashes) arrays, first for whole words and then for each n-gram length."""
    yield np.arange(len(words)), arrays.hash_items(words)
    marked_words = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    code_points = np.frombuffer(
        arrays.flatten(marked_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_ids = arrays.get_parent_indices(
        arrays.lengths_to_offsets(pc.utf8_length(marked_words).to_numpy())
    )
    hashes = code_points * _HASH_MULTIPLIER
    for length in range(2, _NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[length - 1 :]
            )
            yield word_ids[valid_starts], hashes[valid_starts]


def _lookup_subwords(
    words: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and vocabulary indices of in-vocabulary subwords, plus each word's total subword count."""
    matches = []
    counts = np.zeros(len(words), np.int64)
    for word_ids, hashes in _iter_subword_hashes(words):
        counts += np.bincount(word_ids, minlength=len(counts))
        vocab_ids = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        matches.append((word_ids[vocab_ids >= 0], vocab_ids[vocab_ids >= 0]))
    return *map(np.concatenate, zip(*matches)), counts


def _count_codes(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (item indices, codes, counts) for each item's distinct codes, in order of first occurrence."""
    pairs, counts = pc.value_counts(
        arrays.get_parent_indices(offsets).astype(np.int64) << 32 | codes
    ).flatten()
    return *np.divmod(pairs.to_numpy(), 1 << 32), counts.to_numpy()


def _rank_discriminative_subwords(
    words: WordBatch, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return discriminative subword hashes, strongest first, and a mask of those associated with the toxic class.

    Subwords are ranked by a likelihood-ratio test. Words are counted by document frequency, so repetition within
    a single text does not inflate the statistic.
    """
    num_words = len(words.distinct)
    pairs = pc.unique(
        arrays.get_parent_indices(words.offsets).astype(np.int64) * num_words
        + words.codes
    ).to_numpy()
    text_ids, word_ids = np.divmod(pairs, max(num_words, 1))
    doc_freqs = np.stack(
        [
            np.bincount(word_ids[labels[text_ids] == label], minlength=num_words)
            for label in (0, 1)
        ]
    )
    class_shares = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    candidates = []
    for word_ids, hashes in _iter_subword_hashes(words.distinct):
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        observed = np.stack(
            [
                np.bincount(codes, class_freqs[word_ids], len(unique_hashes))
                for class_freqs in doc_freqs
            ]
        )
        llr = (
            observed
            * np.log(np.maximum(observed, 1) / (class_shares * observed.sum(axis=0)))
        ).sum(axis=0)
        rates = observed / class_shares + 1
        is_selected = (llr > _LEAST_EVIDENCE) & (
            rates.max(axis=0) > _LEAST_CONTRAST * rates.min(axis=0)
        )
        candidates.append(
            (
                unique_hashes[is_selected],
                llr[is_selected],
                (rates[1] > rates[0])[is_selected],
            )
        )
    hashes, llr, is_toxic_subword = map(np.concatenate, zip(*candidates))
    order = np.argsort(-llr, kind="stable")
    return hashes[order], is_toxic_subword[order]
