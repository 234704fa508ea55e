"""A single-block causal self-attention network in NumPy, run on batches of context windows.

Each window has ``WINDOW`` inputs. The first ``OVERLAP`` repeat the end of the previous window and
serve only as context, so that each position is predicted in exactly one window.

Activations are stored feature-major, as (features, positions), which gives NumPy long inner loops.
"""

import math

import numpy as np

from mailscope.llm.adam import Weights

WINDOW, OVERLAP = 32, 8
STRIDE = WINDOW - OVERLAP

# Schraudolph (1999): x * BITS_PER_UNIT + BITS_OF_ONE, read as float bits, approximates exp(x).
BITS_PER_UNIT = 2**23 / math.log(2)
BITS_OF_ONE = 127.0 * 2**23
_FEWEST_BITS, _MOST_BITS = (
    BITS_OF_ONE + exponent * BITS_PER_UNIT for exponent in (-40, 40)
)
_MIN_PROBABILITY_MASS = math.exp(-40)
# Added to the gradients of masked inputs, since multiplying subnormal numbers is very slow.
_SUBNORMAL_GUARD = 1e-25
# Additive mask of shape (query position, input). It adds the exponent bias for inputs up to and
# including the query position, and -inf for later inputs so that they get zero attention weight.
_CAUSAL_MASK = np.where(np.tri(STRIDE, WINDOW, OVERLAP), BITS_OF_ONE, -np.inf).astype(
    np.float32
)
# One-hot mask of shape (input, query position) that maps each query position to its own input.
_SELF_POSITION_MASK = np.eye(WINDOW, STRIDE, -OVERLAP, np.float32)


def init_weights(n_embeddings: int, class_priors: np.ndarray, size: int) -> Weights:
    """Initialize seeded weights of dimension ``size`` that predict roughly ``class_priors``."""
    rng = np.random.default_rng(0)
    shapes = {
        "embedding": (n_embeddings, size),
        "position": (WINDOW, size),
        # With a single head, the query and key projections can be fused into one matrix.
        "query_key": (size, size),
        "value": (size, size),
        "expand": (size, size),
        "contract": (size, size),
        "output": (size, len(class_priors)),
    }
    weights = {name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()}
    weights["output_bias"] = np.log(class_priors)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def exponential(bits: np.ndarray, min_bits: float) -> np.ndarray:
    """Compute a piecewise linear approximation of the exponential, overwriting ``bits``.

    This is several times as fast as ``np.exp``. Softmax normalizes by the sum of the same
    approximate values, so probabilities still sum to exactly one.
    """
    flat = bits.reshape(-1)
    np.copyto(
        flat.view(np.int32), flat.clip(min_bits, _MOST_BITS, out=flat), casting="unsafe"
    )
    return flat.reshape(bits.shape)


class ForwardPass:
    """A forward pass over ``inputs``, an array of embedding indices of shape (windows, ``WINDOW``).

    Per-position arguments and results have one value per query position, in window-major order.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray) -> None:
        self._weights, self._inputs = weights, inputs
        self._seen = embedded = weights["embedding"].take(inputs, axis=0)
        embedded += weights["position"]
        # A trailing row of ones folds a per-position subtraction into the matrix product.
        self._keys = np.ones((embedded.shape[-1] + 1, *inputs.shape), embedded.dtype)
        self._keys[:-1] = embedded.transpose(2, 0, 1)
        self._own = self._keys[:-1, :, OVERLAP:].reshape(embedded.shape[-1], -1)
        self._query = weights["query_key"].T @ self._own
        scores = _to_window_major(BITS_PER_UNIT * self._query) @ self._keys[
            :-1
        ].swapaxes(0, 1)
        scores += _CAUSAL_MASK
        self._mass = exponential(scores, 0)
        total_mass = self._mass.reshape(-1, WINDOW) @ np.ones(WINDOW, embedded.dtype)
        self._scale = 1 / (total_mass + _MIN_PROBABILITY_MASS)
        self._context = _to_feature_major(self._mass @ embedded)
        self._context *= self._scale
        self._mixed = weights["value"].T @ self._context
        self._mixed += self._own
        self._hidden = (weights["expand"].T @ self._mixed).clip(0, np.inf)
        # A trailing row of ones folds the output bias into the matrix product.
        self._state = np.ones((len(self._own) + 1, len(self._scale)), embedded.dtype)
        np.add(self._mixed, weights["contract"].T @ self._hidden, out=self._state[:-1])
        output = BITS_PER_UNIT * np.concatenate(
            [weights["output"], weights["output_bias"][None]]
        )
        output[-1] += BITS_OF_ONE
        self._odds = exponential(output.T @ self._state, _FEWEST_BITS)
        self._total = self._odds.sum(axis=0)

    def probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Return the probability, at each position, that the next token is in the given class."""
        return self._odds.take(_flat_class_indices(classes)) / self._total

    def gradients(self, classes: np.ndarray, loss_weights: np.ndarray) -> Weights:
        """Return the cross-entropy gradients, weighting each position by ``loss_weights``.

        This consumes the output buffer, so the forward pass cannot be reused afterwards.
        """
        weights, embedded = self._weights, self._seen
        # The logit gradients are errors * factor. The factor is applied later, to smaller arrays.
        errors = self._odds
        factor = loss_weights / self._total
        np.subtract.at(errors.ravel(), _flat_class_indices(classes), self._total)
        d_output = (self._state * factor) @ errors.T
        d_state = weights["output"] @ errors
        d_state *= factor
        d_hidden = weights["contract"] @ d_state
        d_hidden *= self._hidden > 0
        d_mixed = weights["expand"] @ d_hidden
        d_mixed += d_state
        d_pooled = np.empty_like(self._state)
        d_context = np.multiply(
            weights["value"] @ d_mixed, self._scale, out=d_pooled[:-1]
        )
        d_pooled[-1] = -np.einsum("fp,fp->p", d_context, self._context)
        # Free this buffer so that the next matrix reuses its memory while it is in the CPU cache.
        del errors, self._odds
        d_scores = _to_window_major(d_pooled) @ self._keys.swapaxes(0, 1)
        d_scores *= self._mass
        d_scores += _SUBNORMAL_GUARD
        d_query = _to_feature_major(d_scores @ embedded)
        d_embedded = d_scores.mT @ _to_window_major(self._query)
        d_embedded += self._mass.mT @ _to_window_major(d_context)
        d_embedded += _SELF_POSITION_MASK @ _to_window_major(
            d_mixed + weights["query_key"] @ d_query
        )
        return {
            "embedding": _sum_by_row(self._inputs, d_embedded, weights["embedding"]),
            "position": d_embedded.sum(axis=0),
            "query_key": self._own @ d_query.T,
            "value": self._context @ d_mixed.T,
            "expand": self._mixed @ d_hidden.T,
            "contract": self._hidden @ d_state.T,
            "output": d_output[:-1],
            "output_bias": d_output[-1],
        }


def _to_window_major(values: np.ndarray) -> np.ndarray:
    """Return a view of feature-major activations with shape (windows, positions, features)."""
    return values.reshape(len(values), -1, STRIDE).transpose(1, 2, 0)


def _to_feature_major(matrices: np.ndarray) -> np.ndarray:
    """Convert activations to shape (features, positions), inverting ``_to_window_major``."""
    return np.ascontiguousarray(matrices.transpose(2, 0, 1)).reshape(
        matrices.shape[-1], -1
    )


def _flat_class_indices(classes: np.ndarray) -> np.ndarray:
    return classes * len(classes) + np.arange(len(classes))


def _sum_by_row(rows: np.ndarray, vectors: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Scatter-add ``vectors`` by row of ``table``. A complex view adds two values at a time."""
    complex_dtype = np.result_type(table, np.complex64)
    totals = np.zeros_like(table)
    for total, updates in zip(
        totals.view(complex_dtype).T,
        vectors.reshape(rows.size, -1).view(complex_dtype).T,
    ):
        np.add.at(total, rows.ravel(), updates)
    return totals
