"""Standard deviation and correlation, as aggregates and as summaries that can be stored and merged later.

Merging partial aggregates leaves a constant series with a variance near 1e-28 instead of 0, and
dividing by that gives an arbitrary correlation. These functions therefore detect a constant series
by comparing its minimum and maximum, which are exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def population_stddev(value: str) -> Column:
    """Aggregate: the population standard deviation, exactly 0 for constant input and null for empty input."""
    return F.expr(f"if(min({value}) = max({value}), 0, stddev_pop({value}))")


def pearson(x: str, y: str) -> Column:
    """Aggregate: the Pearson correlation over rows where both values are non-null; null if either is constant."""
    paired_x = _null_if_other_null(x, y)
    paired_y = _null_if_other_null(y, x)
    return _correlation(
        varies=f"min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y})",
        covariance=f"covar_pop({x}, {y})",
        scale=f"stddev_pop({paired_x}) * stddev_pop({paired_y})",
    )


def moments(value: str) -> Column:
    """Aggregate: a mergeable summary of one series (count, mean, sum of squared deviations, min, max)."""
    return F.expr(f"""struct(
            count({value}) AS n,
            coalesce(avg({value}), 0) AS mean,
            coalesce(var_pop({value}) * count({value}), 0) AS squares,
            min({value}) AS low,
            max({value}) AS high)""")


def joint_moments(x: str, y: str) -> Column:
    """Aggregate: a mergeable summary of two series over rows where both values are non-null."""
    paired_x = _null_if_other_null(x, y)
    paired_y = _null_if_other_null(y, x)
    return F.struct(
        moments(paired_x).alias("x"),
        moments(paired_y).alias("y"),
        F.expr(f"coalesce(covar_pop({x}, {y}) * count({paired_x}), 0)").alias(
            "products"
        ),
    )


def merge_moments(a: str, b: str) -> Column:
    """Merge the ``moments`` of two disjoint sets of rows; either summary may be null."""
    merged = F.expr(f"""struct(
            {a}.n + {b}.n AS n,
            {a}.mean + ({b}.mean - {a}.mean) * {_right_count_fraction(a, b)} AS mean,
            {a}.squares + {b}.squares + pow({b}.mean - {a}.mean, 2) * {a}.n * {_right_count_fraction(a, b)} AS squares,
            least({a}.low, {b}.low) AS low,
            greatest({a}.high, {b}.high) AS high)""")
    return _null_safe_merge(a, b, merged)


def merge_joint_moments(a: str, b: str) -> Column:
    """Merge the ``joint_moments`` of two disjoint sets of rows; either summary may be null."""
    delta_product = f"({b}.x.mean - {a}.x.mean) * ({b}.y.mean - {a}.y.mean)"
    comoment = f"{a}.products + {b}.products + {delta_product} * {a}.x.n * {_right_count_fraction(f'{a}.x', f'{b}.x')}"
    merged = F.struct(
        merge_moments(f"{a}.x", f"{b}.x").alias("x"),
        merge_moments(f"{a}.y", f"{b}.y").alias("y"),
        F.expr(comoment).alias("products"),
    )
    return _null_safe_merge(a, b, merged)


def mean_from_moments(summary: str) -> Column:
    """Return the mean from a ``moments`` column; null if the count is 0."""
    return F.expr(f"if({summary}.n > 0, {summary}.mean, NULL)")


def stddev_from_moments(summary: str) -> Column:
    """Compute the population standard deviation from a ``moments`` column."""
    return F.expr(
        f"if({summary}.low = {summary}.high, 0, sqrt(try_divide({summary}.squares, {summary}.n)))"
    )


def correlation_from_moments(summary: str) -> Column:
    """Compute the Pearson correlation from a ``joint_moments`` column."""
    x, y = f"{summary}.x", f"{summary}.y"
    return _correlation(
        varies=f"{x}.low < {x}.high AND {y}.low < {y}.high",
        covariance=f"{summary}.products",
        scale=f"sqrt({x}.squares) * sqrt({y}.squares)",
    )


def _correlation(varies: str, covariance: str, scale: str) -> Column:
    return F.expr(
        f"if({varies} AND {scale} > 0, greatest(-1, least(1, try_divide({covariance}, {scale}))), NULL)"
    )


def _null_if_other_null(value: str, other: str) -> str:
    return f"if({other} IS NULL, NULL, {value})"


def _right_count_fraction(a: str, b: str) -> str:
    return f"({b}.n / greatest({a}.n + {b}.n, 1))"


def _null_safe_merge(a: str, b: str, merged: Column) -> Column:
    return F.when(F.expr(f"{a} IS NULL OR {b} IS NULL"), F.coalesce(a, b)).otherwise(
        merged
    )
