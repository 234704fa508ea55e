"""Document quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Labels are per document, but low quality often comes from a single section. Each document is
therefore modeled as a bag of passages: each passage is encoded, gated attention learns its weight,
and the weighted mean of the encodings is scored. Scores depend only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.llm import arrays
from mailscope.llm.adam import Adam, Weights
from mailscope.llm.corpus import select_keyed_texts
from mailscope.llm.execution import map_texts
from mailscope.llm.passages import N_FEATURES, N_FORM_FEATURES, extract_passage_features
from mailscope.workspace import materialize, scratch_scope

_ENCODING_SIZE, _ATTENTION_SIZE = 16, 8
_N_STEPS = 400
_BAGS_PER_STEP = 192
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Network weights and the standardization parameters for passage features."""

    weights: Weights
    center: np.ndarray
    scale: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Predict the probability of label 1 from all passages. Null is treated as empty text."""
        return map_texts(
            text, lambda texts: pa.array(self._apply(texts).probability), "double"
        )

    def attention(self, text: Column | str) -> Column:
        """Return the attention weight of each passage, in order. The weights sum to one."""

        def compute_attention(texts: pa.Array) -> pa.Array:
            network = self._apply(texts)
            return arrays.lists(network.attention.astype(float), network.offsets)

        return map_texts(text, compute_attention, "array<double>")

    def _apply(self, texts: pa.Array) -> "GatedAttention":
        features, offsets = extract_passage_features(texts)
        return GatedAttention(
            self.weights, (features - self.center) / self.scale, offsets
        )


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 8_192,
    max_passages: int = 131_072,
) -> QualityModel:
    """Train a model on the documents that have a ``quality`` of 0 or 1 in ``labels_df``.

    Training runs on the driver, using a sample selected by id hash of at most ``max_documents``
    complete documents and ``max_passages`` passages in total. Null ids and labels are skipped,
    rows are deduplicated, and multiple labels for the same id are averaged.
    If there are no labels, the model scores every text 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample = (
            _sample_training_data(docs, labels_df, max_documents, max_passages)
            .toArrow()
            .sort_by("draw")
        )
    rng = np.random.default_rng(0)
    weights = init_weights(rng)
    center = np.zeros(N_FEATURES, np.float32)
    scale = np.ones(N_FEATURES, np.float32)
    if not sample.num_rows:
        return QualityModel(weights, center, scale)

    feature_bytes, _ = arrays.utf8_bytes(sample["features"].combine_chunks())
    features = feature_bytes.view(np.float32).reshape(-1, N_FEATURES)
    center = features.mean(axis=0)
    scale[:N_FORM_FEATURES] = (
        features[:, :N_FORM_FEATURES].std(axis=0).clip(min=_MIN_SCALE)
    )
    bag_sizes = sample["n_passages"].to_numpy()
    targets = sample["label"].to_numpy()
    offsets = arrays.lengths_to_offsets(bag_sizes)
    optimizer = Adam(weights, _LEARNING_RATE)
    weights = optimizer.weights
    for bag_ids in rng.integers(len(bag_sizes), size=(_N_STEPS, _BAGS_PER_STEP)):
        inputs = (
            features[arrays.concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])]
            - center
        ) / scale
        network = GatedAttention(
            weights, inputs, arrays.lengths_to_offsets(bag_sizes[bag_ids])
        )
        gradients = network.gradients(targets[bag_ids])
        optimizer.step(
            {name: g + _WEIGHT_DECAY * weights[name] for name, g in gradients.items()}
        )
    return QualityModel(weights, center, scale)


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zeroed output layer, so every bag scores 0.5."""
    shapes = {
        "encoder": (N_FEATURES, _ENCODING_SIZE),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE,),
    }
    zero_init_sizes = {
        "encoder_bias": _ENCODING_SIZE,
        "output": _ENCODING_SIZE,
        "output_bias": 1,
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {name: np.zeros(size) for name, size in zero_init_sizes.items()}
    return {name: value.astype(np.float32) for name, value in weights.items()}


class GatedAttention:
    """A forward pass over a batch of bags, each a non-empty row slice of ``features``."""

    def __init__(
        self, weights: Weights, features: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._weights = weights
        self._features = features
        self.offsets = offsets
        self._bag = arrays.offsets_to_row_indices(offsets)
        starts = offsets[:-1]
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        attn_scores = (self._content * self._gate) @ weights["attention"]
        exp_scores = np.exp(
            attn_scores - np.maximum.reduceat(attn_scores, starts)[self._bag]
        )
        self.attention = exp_scores / np.add.reduceat(exp_scores, starts)[self._bag]
        self._pooled = np.add.reduceat(self.attention[:, None] * self._encoded, starts)
        logit = self._pooled @ weights["output"] + weights["output_bias"]
        self.probability = _sigmoid(logit.astype(float))

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss for the bag-level ``labels``."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        d_logit = ((self.probability - labels) / len(labels)).astype(encoded.dtype)
        weighted_d_logit = self.attention * d_logit[self._bag]
        d_attn_scores = weighted_d_logit * (
            (encoded - self._pooled[self._bag]) @ weights["output"]
        )
        d_gated = np.outer(d_attn_scores, weights["attention"]) * gate
        d_content = d_gated * (1 - content**2)
        d_gate = d_gated * content * (1 - gate)
        d_encoded = (1 - encoded**2) * (
            np.outer(weighted_d_logit, weights["output"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        return {
            "encoder": self._features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_scores @ (content * gate),
            "output": d_logit @ self._pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }


def _sample_training_data(
    docs: DataFrame, labels_df: DataFrame, max_documents: int, max_passages: int
) -> DataFrame:
    """Return ``(draw, label, n_passages, features)`` for the sampled training documents."""
    texts_df = select_keyed_texts(docs)
    sampled_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(texts_df.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    def extract_feature_bytes(batch: pa.Array) -> pa.Array:
        features, offsets = extract_passage_features(batch)
        return arrays.byte_strings(features.ravel(), offsets * N_FEATURES)

    n_passages = F.octet_length("features") / (N_FEATURES * np.float32().itemsize)
    bags_df = materialize(
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .select(F.xxhash64("doc_id", "version").alias("draw"), "label", "text")
        .distinct()
        .select(
            "draw",
            "label",
            map_texts("text", extract_feature_bytes, "binary").alias("features"),
        )
        .withColumn("n_passages", n_passages.cast("long"))
    )
    within_limit_df = (
        bags_df.filter(F.col("n_passages") <= max_passages)
        .select("draw", "n_passages")
        .orderBy("draw")
        .limit(max_documents)
        .withColumn("so_far", F.sum("n_passages").over(Window.orderBy("draw")))
        .filter(F.col("so_far") <= max_passages)
    )
    return bags_df.join(F.broadcast(within_limit_df), "draw", "left_semi")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
