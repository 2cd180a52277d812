"""A fastText-style quality classifier on learned subword embeddings (after Joulin et al., 2017).

Words, their character n-grams and word bigrams are hashed into an embedding table. A document is represented by
the mean of its embeddings and scored by a softmax layer. The table and the layer are trained jointly with
stochastic gradient descent. Mean pooling cannot detect repetition, so a repeated bigram is hashed by the distance
to its previous occurrence instead of by its words, and all consecutive duplicate words share one embedding.

Training reads a bounded sample. The model has a fixed size and is shipped to the executors, so scoring is a
single pass over all documents with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepledger.llm.batches import add_arrow_columns, to_list_array, encode_utf8
from stepledger.llm.tables import write_to_staging
from stepledger.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    lengths_to_bounds,
    combine_hashes,
    mix64,
    expand_ranges,
)

# Character n-gram lengths in bytes. N-grams include the spaces that pad a word.
_NGRAM_SIZES = (2, 3, 4)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, training schedule and training sample limits.

    The sample is the first ``max_documents`` labelled documents in a seeded order, limited to those whose full
    texts fit within a total of ``max_bytes``.
    """

    max_documents: int = 4_000
    max_bytes: int = 16 * 2**20
    buckets: int = 2**18
    dimensions: int = 8
    steps: int = 16_000
    max_epochs: int = 40
    learning_rate: float = 0.2
    seed: int = 0


class QualityModel:
    """An embedding table (``vectors``) and the softmax layer's ``weights`` and ``bias`` for labels 0 and 1."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        self.vectors = vectors
        self.weights = weights
        self.bias = bias

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed from the full ``text`` only.

        All rows are returned, and identical texts get identical scores. Null, empty and blank texts are scored
        from the bias alone. Other columns pass through, and an existing ``score`` is replaced.
        """
        # The layer is linear, so it can be folded into the embedding table, leaving one value per bucket.
        log_odds = self.vectors.astype(float) @ (self.weights[1] - self.weights[0])
        bias = float(self.bias[1] - self.bias[0])

        def score_texts(texts: pa.Array) -> dict:
            margin = _HashedFeatures(texts, len(log_odds)).mean_of(log_odds) + bias
            return {"score": np.exp(-np.logaddexp(0, -margin))}

        return add_arrow_columns(docs, "score DOUBLE", score_texts, encode_utf8("text"))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality``) and the ``text`` of the matching ``docs``.

    Labels other than 0 and 1, null ids and ids without a document are skipped. Duplicate ids keep the
    minimum label and the minimum text. With no training examples, every score is 0.5. The model
    depends only on the data and the seed.
    """
    featurize = partial(_compute_feature_columns, config.buckets)
    sample_df = _sample_training_data(docs, labels, config)
    sample_df = add_arrow_columns(
        sample_df,
        "buckets ARRAY<INT>, shares ARRAY<FLOAT>",
        featurize,
        encode_utf8("text"),
    )
    examples = sample_df.drop("text").toArrow().sort_by("doc_id")
    return _fit_sgd(
        *(examples[name].to_numpy() for name in ("buckets", "shares", "quality")),
        config,
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    sort_keys = [F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id"]
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    sampled_labels = (
        deduped_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sort_keys)
        .limit(config.max_documents)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
    )
    texts = texts.agg(F.min("text").alias("text")).withColumn(
        "size", F.length(encode_utf8("text"))
    )
    texts = write_to_staging(
        texts.filter(F.col("size") <= config.max_bytes), "training-sample"
    )
    # This unpartitioned window only processes the ids and sizes of the bounded sample.
    cumulative_sizes = texts.select(
        "doc_id", F.sum("size").over(Window.orderBy(sort_keys)).alias("used")
    )
    within_budget = cumulative_sizes.filter(F.col("used") <= config.max_bytes)
    return texts.join(F.broadcast(within_budget), "doc_id", "left_semi").drop("size")


def _fit_sgd(
    buckets: np.ndarray,
    feature_weights: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> QualityModel:
    """Train with SGD, using one example per step and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((config.buckets, config.dimensions), np.float32)
    weights = rng.normal(0, config.dimensions**-0.5, (2, config.dimensions)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    example_order = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(config.max_epochs)]
    )[: config.steps]
    for step, example in enumerate(example_order):
        lr = config.learning_rate * (1 - step / len(example_order))
        embeddings = vectors.take(buckets[example], axis=0)
        x = feature_weights[example]
        hidden = x @ embeddings
        logits = weights @ hidden + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example]] -= 1
        if len(x):
            # Scale the update so the document's mean embedding moves at the same rate for any number of features.
            vectors[buckets[example]] = embeddings - np.outer(
                x, lr / (x @ x) * (error @ weights)
            )
        weights -= lr / (1 + hidden @ hidden) * np.outer(error, hidden)
        bias -= lr * error
    return QualityModel(vectors, weights, bias)


class _HashedFeatures:
    """Hashed features for a slice of texts. A word and the bigram that ends with it each have weight 0.5.

    A word's weight is split equally between its own bucket and its n-gram buckets, computed once per distinct word.
    """

    def __init__(self, texts: pa.Array, n_buckets: int):
        self.words = TokenizedTexts(texts)
        self.n_buckets = n_buckets
        hashes = self.words.hashes()
        encoded = pa.array(hashes).dictionary_encode()
        self.word_index = encoded.indices.to_numpy()
        distinct_idx = np.zeros(len(encoded.dictionary), np.int64)
        distinct_idx[self.word_index] = np.arange(len(hashes))
        self.subwords, self.subword_bounds = self._subwords(
            distinct_idx, hashes[distinct_idx]
        )
        self.pairs = self._pairs(hashes)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.n_buckets) >> 32).view(np.int64)

    def _subwords(
        self, distinct_idx: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's bucket followed by its space-padded n-gram buckets, and the per-word offsets."""
        words = self.words
        lengths = words.ends[distinct_idx] - words.starts[distinct_idx] + 2
        bounds = lengths_to_bounds(lengths)
        padded = np.append(
            words.data[expand_ranges(words.starts[distinct_idx] - 1, lengths)],
            words.data[-8:],
        )
        padded[bounds[:-1]] = padded[bounds[1:] - 1] = 32
        byte_windows = np.ndarray(bounds[-1], "<u8", padded, strides=(1,))
        bytes_left = np.repeat(bounds[1:], lengths) - np.arange(bounds[-1])
        ngrams = [byte_windows << (64 - 8 * size) | size for size in _NGRAM_SIZES]
        codes = np.column_stack([np.repeat(hashes, lengths), *ngrams])
        is_valid = np.column_stack(
            [
                bytes_left == np.repeat(lengths, lengths),
                *(bytes_left >= size for size in _NGRAM_SIZES),
            ]
        )
        counts = 1 + sum(np.maximum(lengths - size + 1, 0) for size in _NGRAM_SIZES)
        return self._bucket(mix64(codes[is_valid])), lengths_to_bounds(counts)

    def _pairs(self, hashes: np.ndarray) -> np.ndarray:
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[np.diff(self.words.text_of, prepend=-1) != 0] = 0
        bigrams = combine_hashes(hashes, prev_hashes)
        keys = combine_hashes(bigrams, self.words.text_of)
        order = np.argsort(keys, kind="stable")
        repeats = np.flatnonzero(np.diff(keys[order]) == 0)
        bigrams[order[repeats + 1]] = mix64(
            np.log2(order[repeats + 1] - order[repeats]).astype(np.uint64)
        )
        bigrams[hashes == prev_hashes] = GOLDEN_RATIO_64
        return self._bucket(bigrams)

    def mean_of(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the weighted mean of ``bucket_values`` over each text's buckets."""
        word_means = np.add.reduceat(
            bucket_values[self.subwords], self.subword_bounds[:-1]
        ) / np.diff(self.subword_bounds)
        totals = np.bincount(
            self.words.text_of,
            word_means[self.word_index] + bucket_values[self.pairs],
            len(self.words.counts),
        )
        return totals / np.maximum(2 * self.words.counts, 1)

    def shares(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature weights used by ``mean_of`` as (text index, bucket, weight) arrays, sorted by text."""
        text_idx = self.words.text_of
        sizes = np.diff(self.subword_bounds)[self.word_index]
        buckets = np.append(
            self.subwords[expand_ranges(self.subword_bounds[self.word_index], sizes)],
            self.pairs,
        )
        unique_keys, inverse = np.unique(
            np.append(np.repeat(text_idx, sizes), text_idx) * self.n_buckets + buckets,
            return_inverse=True,
        )
        totals = np.bincount(
            inverse, np.append(np.repeat(1 / sizes, sizes), np.ones(len(text_idx)))
        )
        text_idx, buckets = np.divmod(unique_keys, self.n_buckets)
        return text_idx, buckets, totals / (2 * self.words.counts[text_idx])


def _compute_feature_columns(n_buckets: int, texts: pa.Array) -> dict:
    text_idx, buckets, feature_weights = _HashedFeatures(texts, n_buckets).shares()
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return {
        "buckets": to_list_array(buckets, bounds),
        "shares": to_list_array(feature_weights, bounds),
    }
