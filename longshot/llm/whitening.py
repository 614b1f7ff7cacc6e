"""PCA whitening of embeddings using Golub-Kahan-Lanczos bidiagonalisation.

The centred matrix ``X`` stays distributed by row. Each iteration computes ``u = X v`` for a right
vector ``v``, then ``X^T u``, and aggregates only that product, which is the size of one row. The
iterations build a small bidiagonal matrix whose SVD gives the principal components and their
standard deviations.

A left vector has one entry per row, so it is never stored. It is represented by weights ``w``, with
``u = X w``, and inner products between left vectors reuse the ``X^T u`` already computed. This
allows full reorthogonalisation of both bases, and no state is lost if an executor fails.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.llm.arrays import Ragged
from longshot.llm.tasks import blocks, map_blocks

# Thresholds, relative to the norm of X, for treating a residual or a singular value as zero.
_CONVERGENCE_TOLERANCE = 1e-13
_RANK_TOLERANCE = 1e-7
# X is augmented with the identity scaled by this fraction of its norm. This preserves the
# components and shifts all variances equally, but bounds the weights when X is rank-deficient.
_DAMPING = 1e-3
_PARTITION_BYTES = 64 * 2**20
# Maximum number of partial sums combined by a single task or by the driver.
FAN_IN = 256
_MODEL_COLUMNS = (
    "n long, origin array<double>, shift array<double>, components array<array<double>>,"
    " deviations array<double>, explained array<double>"
)

# Maps weights w to X^T u, where u = X w, with the squared norm of u appended.
Multiply = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """A PCA model fitted on ``n`` vectors, with unit ``components`` by descending ``deviations``.

    The mean is ``origin + shift``, where ``shift`` recovers the precision a large ``origin`` loses.
    ``explained`` is each component's explained variance ratio. All statistics divide by ``n``.
    """

    n: int
    origin: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a single Parquet row. Fails if ``folder`` already exists."""
        row = [np.asarray(value).tolist() for value in astuple(self)]
        spark.createDataFrame([row], _MODEL_COLUMNS).repartition(1).write.parquet(
            folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Whitening":
        """Load a saved model at full precision, to project new vectors into the same space."""
        n, *arrays = spark.read.schema(_MODEL_COLUMNS).parquet(folder).first()
        origin, shift, components, deviations, explained = map(np.array, arrays)
        components = components.reshape(len(deviations), len(origin))
        return cls(n, origin, shift, components, deviations, explained)


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) from rows whose entries are all finite."""
    vector = F.col("embedding").cast("array<double>")
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"), vector.alias("embedding")
    )
    return vectors_df.where(F.forall("embedding", lambda x: F.abs(x) < math.inf))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _pack_vectors(block: pa.RecordBatch) -> dict:
    """Pack a block's vectors into one ``n``-row matrix per distinct vector ``size``."""

    def serialise(matrix: np.ndarray) -> bytes:
        # Most embeddings convert to float32 losslessly, which halves the data moved in each pass.
        with np.errstate(over="ignore"):
            downcast = matrix.astype(np.float32)
        return (downcast if np.array_equal(downcast, matrix) else matrix).tobytes()

    vectors = block["embedding"]
    sizes = vectors.value_lengths().to_numpy()
    matrices = [_to_matrix(vectors.filter(sizes == size)) for size in np.unique(sizes)]
    return {
        "size": [matrix.shape[1] for matrix in matrices],
        "n": [len(matrix) for matrix in matrices],
        "largest": [np.abs(matrix).max() for matrix in matrices],
        "entries": [serialise(matrix) for matrix in matrices],
    }


def _centre_matrices(
    block: pa.RecordBatch, unit: float, mean_terms: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Unpack each matrix as doubles, divide it by ``unit`` and subtract the ``mean_terms``."""
    for n, size, entries in zip(
        block["n"].tolist(), block["size"].tolist(), block["entries"]
    ):
        buffer = entries.as_buffer()
        values = np.frombuffer(buffer, f"f{len(buffer) // (n * size)}")
        matrix = np.divide(values, unit, dtype=np.float64).reshape(n, size)
        for term in mean_terms:
            matrix -= term
        yield matrix


def _add_partial_sums(block: pa.RecordBatch) -> np.ndarray:
    return (
        Ragged.of_binary(block["sum"], np.float64)
        .values.reshape(len(block), -1)
        .sum(axis=0)
    )


def _sum_per_partition(
    df: DataFrame, map_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Sum the fixed-size arrays from ``map_fn`` into one ``sum`` row per non-empty partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = map(map_fn, blocks(batches))
        if (first := next(partial_sums, None)) is not None:
            yield pa.record_batch({"sum": [sum(partial_sums, first).tobytes()]})

    return df.mapInArrow(sum_partition, "sum binary")


def _tree_sum(
    df: DataFrame, n_tasks: int, map_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum one fixed-size array per block into a flat array, which is empty if there are no rows.

    Uses tree aggregation over at most ``n_tasks`` tasks. Up to ``FAN_IN`` tasks need no shuffle.
    """
    sums_df = _sum_per_partition(df.coalesce(n_tasks), map_fn)
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        shuffled = sums_df.withColumn("task", F.spark_partition_id()).repartitionById(
            n_tasks, "task"
        )
        sums_df = _sum_per_partition(shuffled, _add_partial_sums)
    partial_sums = [np.frombuffer(row["sum"]) for row in sums_df.collect()]
    return np.sum(partial_sums, axis=0) if partial_sums else np.empty(0)


def _orthogonalise(
    vector: np.ndarray, basis: np.ndarray, duals: np.ndarray
) -> np.ndarray:
    """Orthogonalise ``vector`` against ``basis`` using its ``duals``. Two passes are sufficient."""
    for _ in range(2):
        vector = vector - (duals @ vector) @ basis
    return vector


def _bidiagonalise(
    multiply: Multiply, converged: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading singular values and right vectors orthogonal to ``converged``.

    The matrix must have norm 1. Returns ``wanted`` pairs, unless the iteration spans an invariant
    subspace, in which case it returns all pairs of that subspace, which may be more or fewer.
    """
    size = converged.shape[1]
    right_basis = converged
    weights = np.empty((0, size))
    products = np.empty((0, size))
    residual = _orthogonalise(
        np.random.default_rng(len(converged)).normal(size=size), converged, converged
    )
    diagonal, superdiagonal = [], []
    while True:
        right_basis = np.vstack([right_basis, residual / np.linalg.norm(residual)])
        w = _orthogonalise(right_basis[-1], weights, products)
        product = multiply(w) + _DAMPING**2 * np.append(w, w @ w)
        diagonal.append(math.sqrt(product[-1]))
        weights = np.vstack([weights, w / diagonal[-1]])
        products = np.vstack([products, product[:-1] / diagonal[-1]])
        residual = _orthogonalise(products[-1], right_basis, right_basis)

        u, damped_values, vt = np.linalg.svd(
            np.diag(diagonal) + np.diag(superdiagonal, 1)
        )
        values = np.sqrt(np.maximum(damped_values**2 - _DAMPING**2, 0))
        superdiagonal.append(np.linalg.norm(residual))
        if superdiagonal[-1] <= _CONVERGENCE_TOLERANCE or len(right_basis) == size:
            return values, vt @ right_basis[len(converged) :]
        if (
            len(values) >= wanted
            and superdiagonal[-1] * np.abs(u[-1, :wanted]).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            return values[:wanted], vt[:wanted] @ right_basis[len(converged) :]


def truncated_svd(
    multiply: Multiply, size: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``wanted`` nonzero singular values and right vectors of a unit-norm matrix.

    A single Lanczos run finds a repeated singular value only once, so the iteration restarts
    orthogonally to the converged vectors until it finds no larger value. Signs are normalised so
    that each vector's largest-magnitude entry is positive.
    """
    values, vectors = np.empty(0), np.empty((0, size))
    while len(values) < size:
        threshold = max([_RANK_TOLERANCE, *values[wanted - 1 : wanted]])
        new_values, new_vectors = _bidiagonalise(
            multiply, vectors, max(wanted - len(values), 1)
        )
        values = np.append(values, new_values)
        vectors = np.vstack([vectors, new_vectors])
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[order]
        if new_values[0] <= threshold + _CONVERGENCE_TOLERANCE:
            break
    top_indices = np.flatnonzero(values > _RANK_TOLERANCE)[:wanted]
    signs = np.sign(vectors[top_indices, np.abs(vectors[top_indices]).argmax(axis=1)])
    return values[top_indices], vectors[top_indices] * signs[:, None]


def fit(embeddings: DataFrame, n_components: int = 32) -> Whitening:
    """Fit the leading principal components of the ``finite_vectors``, read once and cached.

    If lengths differ, only vectors of the most common length are used, with ties going to the
    longer. Rows are not deduplicated. Zero-variance directions cannot be whitened, so
    rank-deficient input can yield fewer components, and an empty table yields none. Components of
    equal variance form an arbitrary basis of their subspace. Other columns are ignored.
    """
    vectors_df = (
        finite_vectors(embeddings).select("embedding").where(F.size("embedding") > 0)
    )
    packed_df = map_blocks(
        vectors_df, _pack_vectors, "size int, n int, largest double, entries binary"
    ).persist()
    try:
        size_stats = packed_df.groupBy("size").agg(
            F.sum("n").alias("n"), F.max("largest")
        )
        size, n, largest = size_stats.orderBy(F.desc("n"), F.desc("size")).first() or (
            0,
            0,
            0,
        )
        if not n:
            empty = np.empty(0)
            return Whitening(0, empty, empty, np.empty((0, 0)), empty, empty)
        return _fit_packed(
            packed_df.where(F.col("size") == size), (n, size), largest, n_components
        )
    finally:
        packed_df.unpersist()


def _fit_packed(
    packed_df: DataFrame, shape: tuple[int, int], largest: float, n_components: int
) -> Whitening:
    n, size = shape
    parallelism = packed_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, 8 * n * size // _PARTITION_BYTES)
    # Scaling by a power of two is exact, and keeps squared entries within floating-point range.
    unit = 2.0 ** (math.frexp(largest)[1] - 1)

    def aggregate(
        map_fn: Callable[[np.ndarray], np.ndarray], *mean_terms: np.ndarray
    ) -> np.ndarray:
        def sum_block(block: pa.RecordBatch) -> np.ndarray:
            return sum(map(map_fn, _centre_matrices(block, unit, mean_terms)))

        return _tree_sum(packed_df, n_tasks, sum_block)

    origin = aggregate(lambda matrix: matrix.sum(axis=0)) / n
    shift = aggregate(lambda matrix: matrix.sum(axis=0), origin) / n
    norm = math.sqrt(aggregate(lambda matrix: (matrix**2).sum(), origin, shift)[0])

    def multiply(weights: np.ndarray) -> np.ndarray:
        def multiply_gramian(matrix: np.ndarray) -> np.ndarray:
            left_vector = matrix @ weights
            return np.append(left_vector @ matrix, left_vector @ left_vector)

        return aggregate(multiply_gramian, origin, shift) / (norm**2 or 1)

    values, components = truncated_svd(multiply, size, n_components)
    deviations = values * norm / math.sqrt(n) * unit
    return Whitening(n, origin * unit, shift * unit, components, deviations, values**2)


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Add a ``whitened`` column to the ``finite_vectors`` that match the model's dimension.

    Requires no shuffle. Null ``vec_id`` values and duplicate rows are preserved, empty input
    returns no rows, and other columns are ignored.
    """

    def project_block(block: pa.RecordBatch) -> dict:
        centred = _to_matrix(block["embedding"]) - model.origin - model.shift
        whitened = centred @ model.components.T / model.deviations
        offsets = np.arange(len(block) + 1) * len(model.components)
        return {"whitened": Ragged(whitened.ravel(), offsets).to_lists()}

    length = F.size("embedding")
    vectors_df = finite_vectors(embeddings).where(
        (length == len(model.origin)) & (length > 0)
    )
    schema = "vec_id long, embedding array<double>, whitened array<double>"
    return map_blocks(vectors_df, project_block, schema)


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute error of the covariance against the identity, or 0 if empty."""

    def compute_moments(block: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [_to_matrix(block["whitened"]), np.ones(len(block))]
        )
        return augmented.T @ augmented

    vectors_df = whitened.select("whitened").where(F.size("whitened") > 0)
    sums = _tree_sum(
        vectors_df, max(vectors_df.rdd.getNumPartitions(), 1), compute_moments
    )
    if not sums.size:
        return 0.0
    means = sums.reshape(math.isqrt(sums.size), -1) / sums[-1]
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return float(np.abs(covariance - np.eye(len(covariance))).max())
