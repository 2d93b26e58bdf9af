"""A linear-chain conditional random field (CRF) for word-level language identification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinefold.llm.words import Words, lengths_to_offsets

_FEATURE_BITS = 17
_MAX_GRAM_BYTES = 3
_MIN_LEXICON_COUNT = 3
_SLICE_BYTES = 2**19

# Training sequences are built by concatenating runs of words from different texts.
_MEAN_RUN_WORDS = 20
_CHAIN_WORDS = 32
_BATCH_WORDS = 4096
_TRAINING_STEPS = 100
_LEARNING_RATE = 0.2

# Prevents label potentials from underflowing to zero in float32.
_MIN_LOG_POTENTIAL = -40.0


def forward_backward(
    scores: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per token and the expected transition counts.

    `tokens` index the rows of `scores` and form consecutive sequences of the given `lengths`.
    Sequences are packed in time-major order, longest first, so each time step is a contiguous slice.
    """
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    step_offsets = lengths_to_offsets(batch_sizes)
    seq_ids = np.repeat(np.arange(len(lengths)), lengths)
    packed_indices = (
        step_offsets[np.arange(len(tokens)) - lengths_to_offsets(lengths)[seq_ids]]
        + np.argsort(order)[seq_ids]
    )
    packed_tokens = np.empty_like(tokens)
    packed_tokens[packed_indices] = tokens

    log_potentials = np.maximum(
        scores - scores.max(axis=1, keepdims=True), _MIN_LOG_POTENTIAL
    )
    potentials = np.exp(log_potentials, dtype=np.float32).take(packed_tokens, axis=0)
    transition_potentials = np.exp(transitions - transitions.max(), dtype=np.float32)
    ones = np.ones_like(transition_potentials)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    starts = step_offsets.tolist()

    def get_step_slices(step: int) -> tuple[slice, slice]:
        prev_start, start, end = starts[step - 1 : step + 2]
        return slice(prev_start, prev_start + end - start), slice(start, end)

    for prev, curr in map(get_step_slices, range(1, len(batch_sizes))):
        weights = forward[prev].dot(transition_potentials) * potentials[curr]
        forward[curr] = weights / weights.dot(ones)
    # Backward message for each token, indexed by the next token's label. Zero at the end of a sequence.
    next_messages = np.zeros_like(potentials)
    for prev, curr in map(get_step_slices, reversed(range(1, len(batch_sizes)))):
        weights = backward[curr] * potentials[curr]
        next_messages[prev] = weights = weights / weights.dot(ones)
        backward[prev] = weights.dot(transition_potentials.T)
    forward /= (forward * backward).dot(ones)
    return (forward * backward).take(packed_indices, axis=0), forward.T.dot(
        next_messages
    ) * transition_potentials


@dataclass(frozen=True)
class Lexicon:
    """Sorted `hashes` of common words, each with the language where its relative frequency is highest."""

    hashes: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: pa.Array, tokens: np.ndarray, labels: np.ndarray
    ) -> Lexicon:
        """Build a lexicon from tokens, given as vocabulary indices, and their labels."""
        vocab_hashes = np.concatenate(
            [_lowercase_words(chunk).hashes() for chunk in _iter_slices(vocabulary)]
        )
        hashes, hash_indices = np.unique(vocab_hashes, return_inverse=True)
        counts = np.zeros((len(hashes), labels.max() + 1), np.float32)
        np.add.at(counts, (hash_indices.astype(np.int32)[tokens], labels), 1)
        is_common = counts.sum(axis=1) >= _MIN_LEXICON_COUNT
        return cls(
            hashes[is_common], (counts[is_common] / counts.sum(axis=0)).argmax(axis=1)
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of known words in `hashes` and their indices in the lexicon."""
        lexicon_indices = np.searchsorted(self.hashes, hashes)
        in_bounds = np.flatnonzero(lexicon_indices < len(self.hashes))
        matched = in_bounds[
            self.hashes[lexicon_indices[in_bounds]] == hashes[in_bounds]
        ]
        return matched, lexicon_indices[matched]


@dataclass(frozen=True)
class WordTagger:
    """A trained CRF. Model size depends on the number of languages, not on the corpus size."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(cls, texts: pa.Array, languages: Sequence[str]) -> WordTagger:
        """Fit by maximum likelihood on code-switched sequences spliced from texts that contain letters."""
        vocabulary, tokens, lengths = _dictionary_encode_words(texts)
        language_names, text_labels = np.unique(languages, return_inverse=True)
        labels = np.repeat(text_labels.astype(np.int16), lengths)
        tagger = cls(
            tuple(language_names.tolist()),
            Lexicon.of(vocabulary, tokens, labels),
            np.zeros((2**_FEATURE_BITS, len(language_names)), np.float32),
            np.zeros((len(language_names), len(language_names)), np.float32),
        )
        parameters = (tagger.weights, tagger.transitions)
        squared_gradients = [np.ones_like(param) for param in parameters]
        for batch in _sample_training_batches(len(tokens)):
            gradients = tagger.gradients(vocabulary.take(tokens[batch]), labels[batch])
            for param, squared_sum, gradient in zip(
                parameters, squared_gradients, gradients
            ):
                squared_sum += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(squared_sum)
        return tagger

    def chances(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return per-word language probabilities for consecutive texts of the given `lengths`."""
        encoded = words.dictionary_encode()
        scores = self._scores(
            self._features(encoded.dictionary), len(encoded.dictionary)
        )
        return forward_backward(
            scores, encoded.indices.to_numpy(), lengths, self.transitions
        )[0]

    def gradients(
        self, words: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected feature and transition counts for equal-length sequences."""
        encoded = words.dictionary_encode()
        features = list(self._features(encoded.dictionary))
        tokens = encoded.indices.to_numpy()
        scores = self._scores(features, len(encoded.dictionary))
        label_seqs = labels.reshape(-1, _CHAIN_WORDS)
        lengths = np.full(len(label_seqs), _CHAIN_WORDS)
        marginals, expected = forward_backward(
            scores, tokens, lengths, self.transitions
        )
        errors = _sum_by_group(
            tokens, np.eye(len(self.languages))[labels] - marginals, len(scores)
        )
        word_ids, feature_ids = map(np.concatenate, zip(*features))
        observed = np.zeros_like(expected)
        np.add.at(observed, (label_seqs[:, :-1], label_seqs[:, 1:]), 1)
        return (
            _sum_by_group(
                feature_ids, errors.take(word_ids, axis=0), len(self.weights)
            ),
            observed - expected,
        )

    def _scores(self, features, num_words: int) -> np.ndarray:
        return sum(
            _sum_by_group(word_ids, self.weights.take(feature_ids, axis=0), num_words)
            for word_ids, feature_ids in features
        )

    def _features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching word indices and their row indices in `weights` for each feature template."""
        lowercased = _lowercase_words(words)
        data = np.frombuffer(lowercased.data + bytes(_MAX_GRAM_BYTES), np.uint8).astype(
            np.uint32
        )
        lengths = lowercased.ends - lowercased.starts
        word_ids = np.repeat(np.arange(len(words)), lengths + 1)
        remaining_bytes = lowercased.ends[word_ids] - np.arange(len(word_ids))
        ngrams = np.zeros(len(word_ids), np.uint32)
        for size in range(1, _MAX_GRAM_BYTES + 1):
            ngrams = ngrams << 8 | data[size - 1 : size - 1 + len(word_ids)]
            within_word = remaining_bytes >= size
            long_enough = np.flatnonzero(lengths >= size)
            yield word_ids[within_word], _hash_features("gram", ngrams[within_word])
            yield long_enough, _hash_features(
                "prefix", ngrams[lowercased.starts[long_enough]]
            )
            yield long_enough, _hash_features(
                "suffix", ngrams[lowercased.ends[long_enough] - size]
            )
        matched, lexicon_indices = self.lexicon.find(lowercased.hashes())
        yield matched, _hash_features("word", lexicon_indices)
        yield matched, _hash_features("lexicon", self.lexicon.labels[lexicon_indices])


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string array into small slices to limit the memory used by intermediate copies."""
    step = max(len(values) * _SLICE_BYTES // max(values.nbytes, 1), 1)
    return (values[start : start + step] for start in range(0, len(values), step))


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's vocabulary index, and each text's word count."""
    word_to_id: dict[str, int] = {}
    tokens, lengths = [], []
    for words in map(Words.of_letters, _iter_slices(texts)):
        encoded = words.strings().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(False)
        word_ids = [
            word_to_id.setdefault(word, len(word_to_id)) for word in distinct_words
        ]
        tokens.append(np.array(word_ids, np.int32)[encoded.indices.to_numpy()])
        lengths.append(words.counts)
    return (
        pa.array(word_to_id, pa.large_string()),
        np.concatenate(tokens),
        np.concatenate(lengths),
    )


def _lowercase_words(words: pa.Array) -> Words:
    return Words.between_spaces(pc.utf8_lower(words))


def _hash_features(template: str, values: np.ndarray) -> np.ndarray:
    """Hash values of up to three bytes, namespaced by the first letter of the template name."""
    keys = values.astype(np.uint32) | ord(template[0]) << 24
    return keys * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    columns = [np.bincount(group_ids, column, num_groups) for column in rows.T]
    return np.stack(columns, axis=1, dtype=np.float32)


def _sample_training_batches(num_tokens: int) -> Iterator[np.ndarray]:
    """Yield batches of token indices made of contiguous runs with random starts and lengths."""
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS):
        is_run_start = rng.random(_BATCH_WORDS) < 1 / _MEAN_RUN_WORDS
        yield np.cumsum(
            np.where(is_run_start, rng.integers(num_tokens, size=_BATCH_WORDS), 1)
        ) % num_tokens
