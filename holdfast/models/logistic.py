"""L2-regularised logistic regression, fitted in a small number of passes over the data.

Each task sums the exact gradient of its rows and the Hessian block for numeric terms and frequent categories,
so Newton's method converges in about six passes. All regularisation strengths share each pass: a search over
20 values scans each fold six times, where 20 separate fits would scan it over a thousand times.

Rare categories stay sparse regardless of cardinality. Each contributes only its diagonal Hessian entry, and the
optimiser approximates the rest from previous steps, as in L-BFGS. It converges to the same minimum.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.matrices import from_matrix
from holdfast.models.balance import balanced_weight, label_counts
from holdfast.models.encoding import CATEGORY, Term, group_by_feature
from holdfast.models.linear import LinearModel
from holdfast.sources.workspace import cached

# Inverse regularisation strength of the primary model.
PRIMARY_C = 0.0746
MAX_PASSES = 300
RELATIVE_TOLERANCE = 1e-10
N_DENSE_TERMS = 96
LBFGS_HISTORY_SIZE = 20
# Rows aggregated per chunk, sized so that the design matrix fits in the CPU cache.
CHUNK_ROWS = 1000


class LogisticFit(NamedTuple):
    """A fitted model and its objective value, ``|weights|^2 / 2 + C * weighted loss``."""

    model: LinearModel
    objective: float


class _ParameterLayout:
    """Parameter vector layout: the intercept, numeric terms, then categories by descending frequency."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self.terms = sorted(
            terms, key=lambda term: (term.kind == CATEGORY, -term.train_mean)
        )
        self.width = 1 + len(terms)
        self.n_dense = 1 + min(len(terms), N_DENSE_TERMS)
        self.place_type = np.min_scalar_type(self.width)
        term_index = {term: i for i, term in enumerate(self.terms, 1)}
        self._features = {
            feature: (
                group[0],
                pa.array([term.category for term in group]),
                np.array([*map(term_index.get, group), self.width]),
            )
            for feature, group in group_by_feature(self.terms).items()
        }

    def inputs(self) -> Column:
        """Return a struct column of encoded numeric features and raw categorical features."""
        first_terms = [term for term, _, _ in self._features.values()]
        columns = [
            F.col(t.feature) if t.kind == CATEGORY else t.encoded().alias(t.feature)
            for t in first_terms
        ]
        return F.struct(F.lit(1.0).alias("intercept"), *columns)

    def point(self, model: LinearModel) -> np.ndarray:
        return np.array(
            [model.intercept, *[model.weights[term] for term in self.terms]]
        )

    def compact(self, inputs: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the numeric values, and the parameter indices for the intercept and each categorical feature."""
        numeric = []
        indices = [np.zeros(len(inputs), np.intp)]
        for feature, (term, categories, term_indices) in self._features.items():
            if term.kind == CATEGORY:
                indices.append(
                    term_indices[
                        pc.index_in(inputs.field(feature), categories)
                        .fill_null(-1)
                        .to_numpy()
                    ]
                )
            else:
                numeric.append(inputs.field(feature).to_numpy())
        return np.array(numeric, float).reshape(len(numeric), len(inputs)), np.array(
            indices, self.place_type
        )

    def expand(
        self, numeric: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the dense design matrix, and the row and parameter index of each rare category occurrence."""
        dense = np.zeros((self.n_dense, indices.shape[1]))
        dense[1 : 1 + len(numeric)] = numeric
        rows = np.tile(np.arange(indices.shape[1]), len(indices))
        indices = indices.ravel().astype(np.intp)
        is_dense = indices < self.n_dense
        is_sparse = (indices >= self.n_dense) & (indices < self.width)
        dense[indices[is_dense], rows[is_dense]] = 1.0
        return dense, rows[is_sparse], indices[is_sparse]


def _log_odds(
    params: np.ndarray,
    dense: np.ndarray,
    sparse_rows: np.ndarray,
    sparse_indices: np.ndarray,
) -> np.ndarray:
    return params[: len(dense)] @ dense + np.bincount(
        sparse_rows, params[sparse_indices], dense.shape[1]
    )


def log_odds_per_model(models: Sequence[LinearModel]) -> Column:
    """Return an array column with each model's log-odds. All models must have the same terms."""
    layout = _ParameterLayout(models[0].terms)
    param_vectors = [layout.point(model) for model in models]

    def score_batch(inputs: pa.Array) -> pa.Array:
        encoded = layout.expand(*layout.compact(inputs))
        return from_matrix(
            np.column_stack([_log_odds(params, *encoded) for params in param_vectors])
        )

    return F.arrow_udf(score_batch, "array<double>")(layout.inputs())


def _compress_array(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8, "little") + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def _decompress_array(data: bytes, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd"),
        dtype,
    )


def _encode_blocks(df: DataFrame, layout: _ParameterLayout) -> DataFrame:
    """Encode each Arrow batch as one compressed block, so that later passes need no per-row conversion."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            numeric, indices = layout.compact(batch["inputs"])
            numeric = np.vstack(
                [batch["label"].to_numpy(), batch["weight"].to_numpy(), numeric]
            )
            yield pa.record_batch(
                {
                    "size": [len(batch)],
                    "numbers": [_compress_array(numeric)],
                    "places": [_compress_array(indices)],
                }
            )

    design_df = df.select(layout.inputs().alias("inputs"), "label", "weight")
    return design_df.mapInArrow(
        encode_batches, "size long, numbers binary, places binary"
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], layout: _ParameterLayout
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for block in (row for batch in batches for row in batch.to_struct_array()):
        n_rows, chunk_size = block["size"].as_py(), max(CHUNK_ROWS, layout.width)
        numeric = _decompress_array(block["numbers"].as_py(), np.dtype(float)).reshape(
            -1, n_rows
        )
        indices = _decompress_array(block["places"].as_py(), layout.place_type).reshape(
            -1, n_rows
        )
        yield from (
            (numeric[:, i : i + chunk_size], indices[:, i : i + chunk_size])
            for i in range(0, n_rows, chunk_size)
        )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
    layout: _ParameterLayout,
    param_vectors: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's loss, gradient, sparse Hessian diagonal and dense Hessian for each parameter vector."""
    width = layout.width
    sums = np.zeros((len(param_vectors), 1 + 2 * width + layout.n_dense**2))
    for numeric, indices in _iter_chunks(batches, layout):
        dense, sparse_rows, sparse_indices = encoded = layout.expand(
            numeric[2:], indices
        )
        label, weight = numeric[:2]
        for acc, params in zip(sums, param_vectors):
            loss, gradient, sparse_diagonal, hessian = np.split(
                acc, [1, 1 + width, 1 + 2 * width]
            )
            log_odds = _log_odds(params, *encoded)
            softplus = np.logaddexp(0.0, log_odds)
            probability = np.exp(log_odds - softplus)
            residuals = weight * (probability - label)
            hessian_weights = weight * probability * (1 - probability)
            scaled = dense * np.sqrt(hessian_weights)
            loss += weight @ (softplus - label * log_odds)
            gradient[: len(dense)] += dense @ residuals
            gradient += np.bincount(sparse_indices, residuals[sparse_rows], width)
            sparse_diagonal += np.bincount(
                sparse_indices, hessian_weights[sparse_rows], width
            )
            hessian += (scaled @ scaled.T).ravel()
    yield pa.RecordBatch.from_pydict({"sums": from_matrix(sums.reshape(1, -1))})


def _aggregate_loss_sums(
    blocks_df: DataFrame, layout: _ParameterLayout, param_vectors: np.ndarray
) -> np.ndarray:
    """Run one pass over the data and add up the partial sums element-wise on the executors."""
    partials_df = blocks_df.mapInArrow(
        lambda batches: _compute_partial_sums(batches, layout, param_vectors),
        "sums array<double>",
    )
    totals_df = (
        partials_df.select(F.posexplode("sums").alias("cell", "part"))
        .groupBy("cell")
        .agg(F.sum("part"))
    )
    return (
        totals_df.toArrow()
        .sort_by("cell")[1]
        .to_numpy()
        .reshape(len(param_vectors), -1)
    )


@dataclass
class _NewtonOptimizer:
    """Damped Newton optimiser for one regularisation strength."""

    c: float
    best: np.ndarray
    history: deque[tuple[np.ndarray, np.ndarray]]
    gradient: np.ndarray | None = None
    step: np.ndarray | float = 0.0
    objective: float = np.inf
    converged: bool = False

    def advance(self, sums: np.ndarray, n_dense: int) -> None:
        """Update the state from the loss sums evaluated at ``best + step`` and compute the next step."""
        params = self.best + self.step
        penalty_mask = np.append(0.0, np.ones(len(params) - 1))
        loss, gradient, sparse_diagonal, hessian = np.split(
            self.c * sums, [1, 1 + len(params), 1 + 2 * len(params)]
        )
        objective = float(loss[0] + penalty_mask @ params**2 / 2)
        if not objective <= self.objective:
            self.step /= 2
            return
        gradient += penalty_mask * params
        if self.gradient is not None:
            self.history.append((self.step, gradient - self.gradient))
        self.best, self.objective, self.gradient = params, objective, gradient
        self.step = -self._solve(
            hessian.reshape(n_dense, -1) + np.diag(penalty_mask[:n_dense]),
            sparse_diagonal + 1,
        )
        self.converged = -gradient @ self.step <= RELATIVE_TOLERANCE * objective

    def _solve(self, hessian: np.ndarray, sparse_diagonal: np.ndarray) -> np.ndarray:
        """Apply the approximate inverse Hessian to the gradient using the L-BFGS two-loop recursion."""
        residual, alphas = self.gradient, []
        for step, gradient_delta in reversed(self.history):
            alphas.append(step @ residual / (step @ gradient_delta))
            residual = residual - alphas[-1] * gradient_delta
        direction = residual / sparse_diagonal
        direction[: len(hessian)] = np.linalg.lstsq(hessian, residual[: len(hessian)])[
            0
        ]
        for step, gradient_delta in self.history:
            direction += (
                alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
            ) * step
        return direction


def minimize_loss(
    df: DataFrame,
    terms: Sequence[Term],
    c_values: Sequence[float],
    initial_model: LinearModel | None = None,
) -> list[LogisticFit]:
    """Fit one model per C value. ``df`` must contain the terms' features, ``label`` and ``weight``."""
    layout = _ParameterLayout(terms)
    initial_params = (
        layout.point(initial_model) if initial_model else np.zeros(layout.width)
    )
    history_size = LBFGS_HISTORY_SIZE if layout.width > layout.n_dense else 0
    optimizers = [
        _NewtonOptimizer(c, initial_params, deque(maxlen=history_size))
        for c in c_values
    ]
    with cached(_encode_blocks(df, layout)) as blocks_df:
        for _ in range(MAX_PASSES):
            active = [opt for opt in optimizers if not opt.converged]
            if not active:
                return [
                    LogisticFit(
                        LinearModel(layout.terms, opt.best[1:], opt.best[0]),
                        opt.objective,
                    )
                    for opt in optimizers
                ]
            for optimizer, sums in zip(
                active,
                _aggregate_loss_sums(
                    blocks_df, layout, np.array([opt.best + opt.step for opt in active])
                ),
            ):
                optimizer.advance(sums, layout.n_dense)
    raise ArithmeticError(f"The logistic fit did not converge in {MAX_PASSES} passes")


def fit_logistic_path(
    df: DataFrame, terms: Sequence[Term], c_values: Sequence[float]
) -> list[LogisticFit]:
    """Fit a class-balanced model for each C value, sharing every pass over the data."""
    weight = balanced_weight(label_counts(df))
    return minimize_loss(
        df.select(*group_by_feature(terms), "label", weight.alias("weight")),
        terms,
        c_values,
    )


def fit_logistic(
    df: DataFrame, terms: Sequence[Term], c: float = PRIMARY_C
) -> LogisticFit:
    """Fit a class-balanced model. ``df`` must contain the terms' features and a 0/1 ``label``."""
    return fit_logistic_path(df, terms, [c])[0]
