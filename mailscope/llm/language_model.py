"""Score texts with a small causal self-attention model trained on the corpus itself.

The ``attention`` network predicts the class of the next subword, and corpus counts give the
subword's probability within its class. This yields a distribution over the whole vocabulary at the
cost of a small softmax. Subwords are clustered into classes by their predecessor distributions.

Training runs for one epoch, split into a few stages of increasing size. In each stage, every task
runs gradient descent on its own partition from the current weights, and Spark averages the results.
Only the weights and two count tables are collected, and the vocabulary bounds their size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.llm import arrays, attention
from mailscope.llm.adam import Adam, Weights, flattened, unflatten_weights
from mailscope.llm.attention import OVERLAP, STRIDE, WINDOW
from mailscope.llm.corpus import KEY, select_keyed_texts
from mailscope.llm.execution import map_batches, map_values
from mailscope.llm.subwords import load_encoder, broadcast_vocabulary
from mailscope.workspace import materialize

# Subword ids are 16-bit. The last two are reserved for the text boundary and padding tokens.
N_IDS = 2**16
BORDER, FILLER = N_IDS - 2, N_IDS - 1

# The most frequent subwords each get their own embedding, and all others share one.
_N_EMBEDDINGS = 1_024
_N_CLASSES = 32
_CLUSTERING_PASSES = 12
# Additive smoothing, so that no subword has zero probability.
_PRIOR_COUNT = 0.01
# Training stage boundaries over 64 hash buckets of the texts.
_STAGES = (0, 4, 16, 64)
_LEARNING_RATE = 0.03
_WINDOWS_PER_STEP = 128
_SCORING_BATCH_SIZE = 384


@dataclass(frozen=True)
class Lexicon:
    """Lookup tables from subword id to embedding row, class and within-class log10 probability."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its lexicon."""

    lexicon: Lexicon
    weights: Weights

    def score(self, subwords: Column | str = "subwords") -> Column:
        """Return each ``tokenize_documents`` row's log10 probability, including its end token."""
        return map_values(
            subwords, lambda batch: pa.array(self.log_probabilities(batch)), "double"
        )

    def log_probabilities(self, subwords: pa.BinaryArray) -> np.ndarray:
        """Compute ``score`` for one Arrow batch."""
        totals = np.zeros(len(subwords))
        for text_indices, windows in _window_batches(subwords, _SCORING_BATCH_SIZE):
            targets = windows[:, OVERLAP + 1 :].ravel()
            forward = attention.ForwardPass(
                self.weights, self.lexicon.rows.take(windows[:, :-1])
            )
            log_probs = np.log10(
                forward.probabilities(self.lexicon.classes.take(targets))
            )
            log_probs = (log_probs + self.lexicon.log_shares.take(targets)) * (
                targets != FILLER
            )
            np.add.at(totals, text_indices, log_probs.reshape(-1, STRIDE).sum(axis=1))
        return totals


def tokenize_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``docs`` into the key, ``doc_id``, ``n_subwords`` and packed ``subwords`` columns.

    Training and scoring read the result several times, so it is materialized to tokenize each text
    only once. A null or empty text has no subwords. Duplicate rows and null ids are kept for both
    training and scoring.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def encode(batch: pa.RecordBatch) -> dict:
        encoded = load_encoder(vocabulary.value, in_bulk=True).encode(batch["text"])
        ids = encoded.flatten().to_numpy()
        offsets = arrays.list_offsets(encoded)
        if ids.max(initial=0) >= BORDER:
            raise ValueError(f"the vocabulary must have fewer than {BORDER} ids")
        return {
            **{name: batch[name] for name in (*KEY, "doc_id")},
            "n_subwords": np.diff(offsets),
            "subwords": arrays.byte_strings(ids.astype("<u2"), offsets),
        }

    schema = "id long, version long, doc_id long, n_subwords long, subwords binary"
    return materialize(map_batches(select_keyed_texts(docs), encode, schema))


def fit_language_model(train_df: DataFrame, embedding_dim: int = 8) -> LanguageModel:
    """Train a model on the given ``tokenize_documents`` rows. ``embedding_dim`` must be even.

    An empty input gives a near-uniform model. The weights depend slightly on how the rows are
    partitioned, as with any parallel gradient descent.
    """
    counts = _count_tokens(train_df, lambda ids: ids, N_IDS) + _PRIOR_COUNT
    embedding_rows = np.minimum(
        np.argsort(-counts, kind="stable").argsort(), _N_EMBEDDINGS - 1
    )

    def encode_bigrams(ids: np.ndarray) -> np.ndarray:
        token_rows = embedding_rows.take(ids)
        return token_rows * _N_EMBEDDINGS + np.roll(token_rows, 1)

    bigram_counts = _count_tokens(train_df, encode_bigrams, _N_EMBEDDINGS**2)
    classes = _cluster_by_kl_divergence(bigram_counts.reshape(_N_EMBEDDINGS, -1))[
        embedding_rows
    ]
    class_counts = np.bincount(classes, counts)
    lexicon = Lexicon(embedding_rows, classes, np.log10(counts / class_counts[classes]))

    weights = attention.init_weights(
        _N_EMBEDDINGS, class_counts / counts.sum(), embedding_dim
    )
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(_STAGES[-1]))
    for stage, (start, end) in enumerate(pairwise(_STAGES), 1):
        texts = train_df.filter((bucket >= start) & (bucket < end)).select("subwords")
        weights = _train(texts, LanguageModel(lexicon, weights), _LEARNING_RATE / stage)
    return LanguageModel(lexicon, weights)


def _train(texts: DataFrame, model: LanguageModel, learning_rate: float) -> Weights:
    """Train on each partition separately and average the parameters, weighted by token count."""
    lexicon = model.lexicon

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Adam(model.weights, learning_rate)
        n_tokens = 0
        for batch in batches:
            for _, windows in _window_batches(batch["subwords"], _WINDOWS_PER_STEP):
                targets = windows[:, OVERLAP + 1 :].ravel()
                loss_mask = (targets != FILLER).astype(np.float32)
                forward = attention.ForwardPass(
                    optimizer.weights, lexicon.rows.take(windows[:, :-1])
                )
                classes = lexicon.classes.take(targets)
                optimizer.step(forward.gradients(classes, loss_mask / len(loss_mask)))
                n_tokens += int(loss_mask.sum())
        if n_tokens:
            flat_weights = flattened(optimizer.weights)
            yield pa.record_batch({"n_tokens": [n_tokens], "values": [flat_weights]})

    means = (
        texts.mapInArrow(train_partition, "n_tokens long, values array<float>")
        .select("n_tokens", F.posexplode("values").alias("place", "value"))
        .groupBy("place")
        .agg(
            (F.sum(F.col("value") * F.col("n_tokens")) / F.sum("n_tokens")).alias(
                "mean"
            )
        )
        .toArrow()
    )
    if not means.num_rows:
        return model.weights
    return unflatten_weights(
        model.weights, means.sort_by("place")["mean"].to_numpy().astype(np.float32)
    )


def _window_batches(
    subwords: pa.BinaryArray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text_indices, windows)`` batches. Each window has ``WINDOW`` ids plus the next id.

    Boundary tokens provide the context for a text's first window, and one more is its final
    target. Each batch takes a strided slice of all windows, which shuffles them for training.
    """
    boundary, padding = (token.to_bytes(2, "little") for token in (BORDER, FILLER))
    padded = [
        boundary * (OVERLAP + 1)
        + ids
        + boundary
        + padding * (-(len(ids) // 2 + 1) % STRIDE)
        for ids in subwords.to_pylist()
    ]
    token_ids = np.frombuffer(b"".join(padded), "<u2")
    offsets = arrays.lengths_to_offsets([len(ids) // 2 for ids in padded])
    n_windows = np.diff(offsets) // STRIDE
    text_indices = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(n_windows))
    starts = offsets[text_indices] + arrays.concat_ranges(0, n_windows) * STRIDE
    n_batches = -(-len(starts) // batch_size)
    windows = np.lib.stride_tricks.sliding_window_view(token_ids, WINDOW + 1)
    for batch in range(n_batches):
        yield text_indices[batch::n_batches], windows[starts[batch::n_batches]].astype(
            np.intp
        )


def _count_tokens(
    texts: DataFrame, to_bins: Callable[[np.ndarray], np.ndarray], n_bins: int
) -> np.ndarray:
    """Count tokens per bin, where ``to_bins`` maps ids, including end tokens, to bin indices."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for batch in batches:
            data, offsets = arrays.utf8_bytes(batch["subwords"])
            ids = np.insert(data.view("<u2"), offsets[1:] // 2, BORDER)
            counts += np.bincount(to_bins(ids), minlength=n_bins)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("subwords").mapInArrow(
        count_partition, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["count"].to_numpy(), n_bins)


def _cluster_by_kl_divergence(bigram_counts: np.ndarray) -> np.ndarray:
    """Assign a class to each row of counts using k-means with Kullback-Leibler divergence."""
    centroids = bigram_counts[:_N_CLASSES] + _PRIOR_COUNT
    for _ in range(_CLUSTERING_PASSES):
        log_likelihood = (
            bigram_counts @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
        )
        classes = log_likelihood.argmax(axis=1)
        centroids = np.eye(_N_CLASSES)[classes].T @ bigram_counts + _PRIOR_COUNT
    return np.unique(classes, return_inverse=True)[1]
