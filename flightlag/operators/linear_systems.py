"""Iterative solvers for sparse linear systems over airports or carriers, distributed regardless of input size.

A matrix is a materialized table in coordinate (COO) format, (id, other, weight): ``weight`` is the coefficient
at row ``id`` and column ``other``. Duplicate entries are summed, and every id must have a diagonal entry, even
if it is 0. A vector is a DataFrame of (id, value).

The matrix is partitioned by ``other`` once. Each matrix-vector product is co-partitioned with it by ``id``, so
an iteration shuffles only its partial sums.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.session import overriding
from flightlag.storage.scratch import SizedTable, checkpoint

_ITERATIONS_PER_JOB = 10
_PARTITION_BYTES = 32 * 2**20
_MIN_PARTITIONS = 2


class ConvergenceError(RuntimeError):
    """Raised when a solver does not converge within its iteration limit."""


def total(df: DataFrame, expression: str) -> float:
    """Sum a SQL expression over all rows, returning 0 for an empty DataFrame."""
    return df.selectExpr(f"coalesce(sum({expression}), 0)").collect()[0][0]


def compute_stationary_distribution(
    transitions: SizedTable, initial_vector: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    """Run power iteration on a stochastic matrix until the L1 change in one iteration is at most ``tolerance``.

    Iterations are batched into jobs that end in a checkpoint. Convergence is checked only on a job's last iteration.
    """
    with _partitioned_matrix(transitions) as matrix:
        state = initial_vector.withColumnRenamed("value", "product")
        for completed_steps in range(0, max_steps, _ITERATIONS_PER_JOB):
            for _ in range(min(_ITERATIONS_PER_JOB, max_steps - completed_steps)):
                state = _multiply_matrix_vector(
                    matrix,
                    state.selectExpr("id", "product AS value"),
                    F.col("value"),
                    "value",
                )
            state, [l1_change] = _checkpoint_with_totals(
                state, F.abs(F.col("product") - F.col("value"))
            )
            if l1_change <= tolerance:
                return state.selectExpr("id", "product AS value")
    raise ConvergenceError(f"the shares did not converge in {max_steps} steps")


def solve_conjugate_gradient(
    coefficients: SizedTable,
    rhs: DataFrame,
    tolerance: float = 1e-12,
    max_steps: int = 500,
) -> DataFrame:
    """Solve a symmetric positive definite system by conjugate gradients with a Jacobi (diagonal) preconditioner.

    The Chronopoulos and Gear (1989) variant computes both inner products together, so each iteration
    needs one matrix-vector product and one reduction.
    """
    diagonal = (
        coefficients.rows.where("id = other")
        .groupBy("id")
        .agg(F.sum("weight").alias("diagonal"))
    )
    state = rhs.join(diagonal, "id").selectExpr(
        "id",
        "diagonal",
        "value AS residual",
        "0D AS solution",
        "0D AS direction",
        "0D AS image",
    )
    passthrough_cols = state.columns[1:]
    precond_residual = F.col("residual") / F.col("diagonal")
    squared_norms, alpha = [], 1.0
    with _partitioned_matrix(coefficients) as matrix:
        for _ in range(max_steps):
            state, [squared_norm, curvature] = _checkpoint_with_totals(
                _multiply_matrix_vector(
                    matrix, state, precond_residual, *passthrough_cols
                ),
                F.col("residual") * precond_residual,
                F.col("product") * precond_residual,
            )
            beta = squared_norm / squared_norms[-1] if squared_norms else 0.0
            squared_norms.append(squared_norm)
            if squared_norm <= squared_norms[0] * tolerance**2:
                return state.selectExpr("id", "solution AS value")
            alpha = squared_norm / (curvature - beta * squared_norm / alpha)
            direction, direction_product = precond_residual + beta * F.col(
                "direction"
            ), F.col("product") + beta * F.col("image")
            state = state.withColumns(
                {
                    "direction": direction,
                    "image": direction_product,
                    "solution": F.col("solution") + alpha * direction,
                    "residual": F.col("residual") - alpha * direction_product,
                }
            )
    raise ConvergenceError(f"conjugate gradients did not converge in {max_steps} steps")


@contextmanager
def _partitioned_matrix(matrix: SizedTable) -> Iterator[DataFrame]:
    """Yield the matrix partitioned by ``other``, with a fixed shuffle partition count and no AQE or auto-broadcast."""
    spark_conf = {
        "spark.sql.shuffle.partitions": str(
            max(matrix.byte_size // _PARTITION_BYTES, _MIN_PARTITIONS)
        ),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Omit the stage ID from class names so that all iterations generate the same code, which is compiled once.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with overriding(matrix.rows.sparkSession, spark_conf):
        yield checkpoint(matrix.rows.repartition("other").sortWithinPartitions("other"))


def _multiply_matrix_vector(
    matrix: DataFrame, vectors: DataFrame, vector_expr: Column, *passthrough_cols: str
) -> DataFrame:
    """Multiply the matrix by ``vector_expr`` into ``product``, preserving ``passthrough_cols`` via the diagonal entries."""
    passthrough_aggs = (
        F.max(F.when(F.col("id") == F.col("other"), F.col(name))).alias(name)
        for name in passthrough_cols
    )
    terms = matrix.join(
        vectors.select(
            F.col("id").alias("other"), vector_expr.alias("factor"), *passthrough_cols
        ),
        "other",
    )
    return terms.groupBy("id").agg(
        F.expr("sum(weight * factor) AS product"), *passthrough_aggs
    )


def _checkpoint_with_totals(
    df: DataFrame, *exprs: Column
) -> tuple[DataFrame, list[float]]:
    # An ``Observation`` would avoid this small job, but makes the session unserializable, which breaks MLlib models.
    checkpointed = checkpoint(df)
    return checkpointed, [
        value or 0.0 for value in checkpointed.agg(*map(F.sum, exprs)).collect()[0]
    ]
