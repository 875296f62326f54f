"""A small convolutional text classifier in numpy.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014): filters of several widths
are applied to word embeddings, followed by max pooling and a logistic output layer. A word's embedding is
the sum of several rows of one hashed embedding table, some indexed by the word and some by its stem, so
no vocabulary is needed and a single hash collision has little effect.

Max pooling propagates gradients to only a few positions, which in a long text seldom include a rare
discriminative word. The table is therefore initialized with each word's log-odds for the label (Wang and
Manning, 2012), shrunk by their uncertainty. Words are hashed across the embedding dimensions, each with its
own filter, so that different discriminative words add up instead of being masked by the strongest.

The maximum activation grows with text length by chance alone, so length is also an input to the output
layer. Each training step uses a new random crop of its texts, which keeps the network from overfitting to
a text's most distinctive word. Scoring always uses the full text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided

from vaultloom.llm.arrays import run_starts, top_bits
from vaultloom.llm.texts import tokenize_terms

STEM_BYTES = 6
WORDS_PER_CHUNK = 1 << 14
# Number of standard errors subtracted from a word's log-odds before use.
LOG_ODDS_SHRINKAGE = 2.0
# Word count at which the length feature reaches half its maximum. It saturates to limit the effect of padding.
HALF_SATURATION_LENGTH = 500
MAX_LENGTH_FEATURE = 4


class ConvNetConfig(NamedTuple):
    """Architecture and training hyperparameters."""

    table_bits: int = 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 800
    batch_size: int = 32
    learning_rate: float = 0.01
    table_rate: float = 0.2
    least_excerpt_share: float = 0.1
    least_excerpt_words: int = 48


class ConvNet(NamedTuple):
    """Model parameters. ``filters`` has one row per filter, zero-padded to the maximum filter width.

    ``weights``, ``length_weight`` and ``bias`` form the logistic output layer.
    """

    table: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    length_weight: np.ndarray
    bias: np.ndarray

    def logit(self, text: np.ndarray) -> float:
        """Return the log-odds of the label for one text encoded by ``hash_words``."""
        return self.weigh(self.pool(text)[0], len(text)).item()

    def weigh(self, pooled: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute logits from max-pooled activations and word counts."""
        return (
            pooled @ self.weights
            + _length_feature(lengths) * self.length_weight
            + self.bias
        )

    def pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation and the word position where that window starts."""
        num_filters, window_size = self.filters.shape
        pooled = np.zeros(num_filters, np.float32)
        positions = np.zeros(num_filters, np.int64)
        for chunk_start in range(0, len(text), WORDS_PER_CHUNK):
            rows = self.table.take(
                self.rows(
                    text[chunk_start : chunk_start + WORDS_PER_CHUNK + self.widest - 1]
                ).T,
                axis=0,
            )
            embeddings = np.append(rows.sum(axis=0), np.zeros(window_size, np.float32))
            num_windows = min(WORDS_PER_CHUNK, len(text) - chunk_start)
            windows = as_strided(
                embeddings, (num_windows, window_size), self.table.strides
            ).copy()
            activations = self.filters @ windows.T
            max_indices = activations.argmax(axis=1)
            chunk_max = (
                activations[np.arange(num_filters), max_indices] + self.filter_biases
            )
            pooled, positions = np.maximum(pooled, chunk_max), np.where(
                chunk_max > pooled, chunk_start + max_indices, positions
            )
        return pooled, positions

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to two row indices in the embedding table."""
        return hashes.view(np.uint32) & (len(self.table) - 1)

    @property
    def widest(self) -> int:
        return self.filters.shape[1] // self.table.shape[1]


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return one array per text, with a (term hash, stem hash) row for each term."""
    tokens = tokenize_terms(texts)
    stems = tokens._replace(ends=np.minimum(tokens.ends, tokens.starts + STEM_BYTES))
    return np.split(
        np.stack([tokens.hashes(), ~stems.hashes()], axis=1), tokens.bounds[1:]
    )[:-1]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    config: ConvNetConfig = ConvNetConfig(),
    seed: int = 0,
) -> ConvNet:
    """Minimize the log loss, using Adam for the filters and weights and plain SGD for the embedding table."""
    rng = np.random.default_rng(seed)
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = (
        np.arange(max(config.widths) * config.dimensions)
        < widths[:, None] * config.dimensions
    )
    net = _init_network(texts, labels, config, filter_mask, rng)
    if len(set(labels.tolist())) < 2:
        return net._replace(weights=0 * net.weights)
    moments = [np.zeros((2, *parameter.shape)) for parameter in net[1:]]
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(texts), size=config.batch_size)
        crops = [_random_crop(texts[i], config, rng) for i in batch_indices]
        rows, row_gradients, dense_gradients = compute_gradients(
            net, crops, labels[batch_indices]
        )
        lr_scale = min(1, 2 - 2 * (step - 1) / config.steps)
        np.subtract.at(
            net.table,
            rows,
            (lr_scale * config.table_rate * row_gradients).astype(np.float32),
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            net[1:], dense_gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-4
            parameter -= (
                lr_scale
                * config.learning_rate
                * first_moment
                / (1 - 0.9**step)
                / denominator
            )
        net.filters[~filter_mask] = 0
    return net


def _length_feature(num_words: np.ndarray | int) -> np.ndarray | float:
    return MAX_LENGTH_FEATURE * num_words / (num_words + HALF_SATURATION_LENGTH)


def _random_crop(
    text: np.ndarray, config: ConvNetConfig, rng: np.random.Generator
) -> np.ndarray:
    """Return a slice of random length and position, which may be the full text."""
    crop_length = max(
        round(len(text) * rng.uniform(config.least_excerpt_share, 1)),
        config.least_excerpt_words,
    )
    start = rng.integers(max(len(text) - crop_length, 0) + 1)
    return text[start : start + crop_length]


def _init_network(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    config: ConvNetConfig,
    filter_mask: np.ndarray,
    rng: np.random.Generator,
) -> ConvNet:
    """Initialize small random parameters, then add word log-odds and one filter per dimension that stores them."""
    table = (
        rng.standard_normal((1 << config.table_bits, config.dimensions), np.float32)
        * 0.01
    )
    filters = rng.standard_normal(filter_mask.shape, np.float32) * 0.1
    weights = rng.standard_normal(len(filter_mask), np.float32) * 0.1
    num_channels = min(config.dimensions, config.filters_per_width)
    filters[:num_channels, :num_channels] = np.eye(num_channels)
    weights[:num_channels] = 1
    prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    net = ConvNet(
        table,
        filters * filter_mask,
        0 * weights,
        weights,
        np.zeros(1, np.float32),
        np.array([prior], np.float32),
    )
    for hashes, log_odds in _find_discriminative_words(texts, labels):
        table_indices = (
            net.rows(hashes[:, None]),
            top_bits(hashes[:, None], 8) % num_channels,
        )
        np.add.at(table, table_indices, log_odds[:, None].astype(np.float32) / 2)
    return net


def _find_discriminative_words(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and shrunk log-odds of the words, then the stems, significantly more frequent under label 1."""
    for column in range(2) if labels.any() else ():
        distinct_hashes = (
            hashes[run_starts(hashes)]
            for hashes in (np.sort(text[:, column]) for text in texts)
        )
        positive_docs, negative_docs = [], []
        for hashes, label in zip(distinct_hashes, labels):
            (positive_docs if label else negative_docs).append(hashes)
        hashes, positive_counts = np.unique(
            np.concatenate(positive_docs), return_counts=True
        )
        hashes, positive_counts = (
            hashes[positive_counts > 1],
            positive_counts[positive_counts > 1] + 0.5,
        )
        negative_counts = np.full(len(hashes), 0.5)
        for doc_hashes in negative_docs if len(hashes) else ():
            indices = np.searchsorted(hashes, doc_hashes).clip(max=len(hashes) - 1)
            negative_counts[indices[hashes[indices] == doc_hashes]] += 1
        ratio = (positive_counts / (len(positive_docs) + 1)) / (
            negative_counts / (len(negative_docs) + 1)
        )
        log_odds = np.log(ratio) - LOG_ODDS_SHRINKAGE * np.sqrt(
            1 / positive_counts + 1 / negative_counts
        )
        yield hashes[log_odds > 0], log_odds[log_odds > 0]


def compute_gradients(
    net: ConvNet, texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Backpropagate the mean log loss. Return the embedding rows used, their gradients, and the dense gradients."""
    pooled, positions = map(np.stack, zip(*map(net.pool, texts)))
    lengths = np.array([len(text) for text in texts])
    word_positions = positions[:, :, None] + np.arange(net.widest)
    is_active = (word_positions < lengths[:, None, None]) & (pooled > 0)[:, :, None]
    rows = net.rows(
        np.concatenate(texts)[
            (word_positions + (np.cumsum(lengths) - lengths)[:, None, None])[is_active]
        ]
    )
    windows = np.zeros((*word_positions.shape, net.table.shape[1]), np.float32)
    windows[is_active] = net.table[rows].sum(axis=1)

    logit_gradients = (sigmoid(net.weigh(pooled, lengths)) - labels) / len(texts)
    activation_gradients = logit_gradients[:, None] * net.weights * (pooled > 0)
    filter_gradients = np.einsum("tf,tfwd->fwd", activation_gradients, windows).reshape(
        net.filters.shape
    )
    embedding_gradients = activation_gradients[:, :, None, None] * net.filters.reshape(
        windows.shape[1:]
    )
    output_layer_gradients = (
        logit_gradients @ pooled,
        logit_gradients @ _length_feature(lengths[:, None]),
        logit_gradients.sum(keepdims=True),
    )
    return (
        rows,
        embedding_gradients[is_active][:, None],
        (filter_gradients, activation_gradients.sum(axis=0), *output_layer_gradients),
    )
