"""Solve many sparse, symmetric, positive definite systems with the conjugate gradient method.

Residuals are scaled by the diagonal (Jacobi preconditioning), so that unknowns with very different
numbers of entries converge at similar rates.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longshot.operators.keyed import join_lookup, split_by_size
from longshot.session import entries_per_task, materialize, materialize_iteration

# A system has converged when its squared residual has shrunk by this factor.
_TOLERANCE = 1e-24
_MAX_STEPS = 10_000


def solve_systems(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solve ``A x = b`` per ``keys`` group and return the diagonal entries with a ``solution``.

    ``entries`` has one row per non-zero (``row``, ``column``) of A with its ``value``; diagonal
    rows also hold b as ``target``. Systems with at most ``entries_per_task`` entries are solved
    in a single task; larger ones use the distributed solver.
    """
    small, large = split_by_size(
        materialize(entries), keys, entries_per_task(entries.sparkSession)
    )
    solved = _solve_in_tasks(small, keys)
    return (
        solved if large is None else solved.unionByName(_solve_on_cluster(large, keys))
    )


def _solve_in_tasks(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    def solve(system: pa.Table) -> pa.Table:
        diagonal = system.filter(pc.equal(system["row"], system["column"]))
        row_idx, col_idx = (
            pc.index_in(system[name], diagonal["row"]).to_numpy()
            for name in ("row", "column")
        )
        values = system["value"].to_numpy()
        scale = diagonal["value"].to_numpy()
        residual = diagonal["target"].to_numpy()
        solution = np.zeros(len(diagonal))
        direction = residual / scale
        error = residual @ direction
        threshold = error * _TOLERANCE
        for _ in range(_MAX_STEPS):
            if error <= threshold:
                return diagonal.append_column("solution", pa.array(solution))
            matvec = np.bincount(row_idx, values * direction[col_idx])
            alpha = error / (direction @ matvec)
            solution = solution + alpha * direction
            residual = residual - alpha * matvec
            error, prev_error = residual @ (residual / scale), error
            direction = residual / scale + error / prev_error * direction
        raise ArithmeticError("conjugate gradients did not converge")

    schema = entries.withColumn("solution", F.lit(None).cast("double")).schema
    return entries.groupBy(*keys).applyInArrow(solve, schema)


def _solve_on_cluster(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run distributed conjugate gradient, materializing one table per iteration.

    The table holds each unknown's state and, as ``image``, the product of A and the search direction.
    """
    row_keys = [*keys, "row"]
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    target, scale = F.col("target"), F.col("value")

    def scaled_sum(product: Column) -> Column:
        return F.sum(product / scale)

    error = scaled_sum(residual * residual)
    alpha = F.try_divide(error, F.sum(direction * matvec))
    # Derive the next error from this iteration's aggregates to avoid a second pass.
    error_delta = alpha**2 * scaled_sum(matvec * matvec) - 2 * alpha * scaled_sum(
        residual * matvec
    )
    not_converged = error > scaled_sum(target * target) * _TOLERANCE

    state = entries.where(F.col("row") == F.col("column")).withColumns(
        {"solution": F.lit(0.0), "residual": target, "direction": target / scale}
    )
    for _ in range(_MAX_STEPS):
        directions = state.select(*keys, F.col("row").alias("column"), direction)
        matvec_df = (
            join_lookup(entries, directions, [*keys, "column"])
            .groupBy(*row_keys)
            .agg(F.sum(F.col("value") * direction).alias("image"))
        )
        iteration_df = materialize_iteration(state.join(matvec_df, row_keys))
        coefficients = iteration_df.groupBy(*keys).agg(
            F.when(not_converged, alpha).otherwise(0.0).alias("stride"),
            F.when(not_converged, 1 + error_delta / error)
            .otherwise(0.0)
            .alias("momentum"),
        )
        if coefficients.where(F.col("stride") > 0).isEmpty():
            return iteration_df.select(*entries.columns, "solution")
        state = (
            join_lookup(iteration_df, coefficients, keys)
            .withColumn("solution", F.col("solution") + F.col("stride") * direction)
            .withColumn("residual", residual - F.col("stride") * matvec)
            .withColumn("direction", residual / scale + F.col("momentum") * direction)
            .select(*state.columns)
        )
    raise ArithmeticError("conjugate gradients did not converge")
