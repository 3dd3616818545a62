"""Minimum covariance determinant estimates for any number of groups, by built-in functions only.

The estimate is the mean and covariance of the share of a group's points whose covariance has the
least determinant, so the remaining points can't disturb it. It is found by the concentration steps
of Rousseeuw and Van Driessen (1999): keep the points nearest to the current estimate, and estimate
again. Every step is two aggregations over all points; no group is ever gathered in a task.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.frames import unique_column_name
from dewline.runtime import materialize

# Estimates take some hundred bytes each. More of them than this are joined by a salted shuffle.
MAX_BROADCAST_GROUPS = 20_000

_N_SALTS = 64
_REWEIGHTING_QUANTILE = 0.975
# Values are rounded to so many steps per unit, which bounds the state of an exact percentile.
_STEPS = 200


@dataclass(frozen=True)
class RobustFit:
    """Per ``group``, a struct ``estimate``.

    Its fields ``m<i>`` are the mean. Its fields ``w<i>_<j>`` are the lower triangle of the matrix
    that whitens the group: the inverse of the covariance's Cholesky factor.
    """

    estimates: DataFrame
    n_groups: int
    n_dimensions: int

    def borrowed(self, groups: DataFrame) -> "RobustFit":
        """A fit that gives each ``group`` the estimate of the first of its ``lenders`` with one."""
        lender = F.posexplode("lenders").alias("turn", "group")
        offers = groups.select(F.col("group").alias("borrower"), lender)
        offers = _skew_safe_join(
            offers, self.estimates, ["group"], self.n_groups, "borrower"
        )
        first = F.min_by("estimate", "turn").alias("estimate")
        chosen = materialize(
            offers.groupBy(F.col("borrower").alias("group")).agg(first)
        )
        return RobustFit(chosen, chosen.count(), self.n_dimensions)

    def with_distance(
        self, rows: DataFrame, group: Column, point: str, name: str
    ) -> DataFrame:
        """Add the squared Mahalanobis distance of the array ``point``; null without an estimate."""
        key = unique_column_name(rows, "group")
        own = unique_column_name(rows, "estimate")
        keyed = rows.withColumn(key, group)
        estimates = self.estimates.toDF(key, own)
        joined = _skew_safe_join(keyed, estimates, [key], self.n_groups, point, "left")
        distance = _squared_mahalanobis_distance(point, self.n_dimensions, f"{own}.")
        return joined.withColumn(name, distance).drop(key, own)


def fit_robust_covariance(
    points: DataFrame,
    floors: Sequence[float],
    *,
    support: float = 0.6,
    min_points: int = 25,
    tolerance: float = 0.02,
    max_steps: int = 30,
) -> RobustFit:
    """Estimate each ``group`` of at least ``min_points`` rows from its array column ``point``.

    Two starts, the plain estimate and the coordinate-wise median, are each concentrated on the
    share ``support`` of the points, until no log determinant falls by more than ``tolerance``. The
    one of lesser determinant is then refitted on all points that it finds unremarkable.

    The squares of ``floors`` are added to the variances. They keep the covariance invertible where
    most points agree in a coordinate, and say what difference is too small to matter.
    """
    n = len(floors)
    medians = [
        F.expr(f"median(rint(point[{i}] * {_STEPS})) / {_STEPS}") for i in range(n)
    ]
    overall = materialize(
        points.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.array(*medians).alias("median"),
            *_moment_aggregates(n),
        )
        .filter(F.col("size") >= min_points)
    )
    n_groups = overall.count()
    fields = [
        *(f"m{i}" for i in range(n)),
        *(f"w{i}_{j}" for i, j in _lower_triangle_indices(n)),
    ]
    plain = _add_whitening_matrix(overall, floors, 1.0).selectExpr(
        "group", "0 AS start", *fields
    )
    diagonal = (f"{(i == j) / floors[i]}D" for i, j in _lower_triangle_indices(n))
    central = overall.selectExpr(
        "group", "1", *(f"median[{i}]" for i in range(n)), *diagonal
    )
    estimates = materialize(plain.union(central).withColumn("log_det", F.lit(math.inf)))

    keys = ["group", "start"]
    distance = _squared_mahalanobis_distance("point", n)
    for _ in range(max_steps):
        measured = _skew_safe_join(points, estimates, ["group"], n_groups)
        measured = measured.withColumn("rank", F.rint(F.log(distance + 1e-9) * _STEPS))
        cuts = measured.groupBy(*keys).agg(F.percentile("rank", support).alias("cut"))
        nearest = _skew_safe_join(measured, cuts, keys, n_groups).filter("rank <= cut")
        moments = nearest.groupBy(*keys).agg(
            F.max("log_det").alias("before"), *_moment_aggregates(n)
        )
        estimates = _add_whitening_matrix(moments, floors, support).select(
            *keys, "before", "log_det", *fields
        )
        estimates = materialize(estimates)
        if (
            estimates.agg(F.max(F.expr("before - log_det"))).first()[0] or 0
        ) <= tolerance:
            break

    least = F.min(F.struct("log_det", "start", *fields)).alias("least")
    best = estimates.groupBy("group").agg(least).select("group", "least.*")
    is_inlier = distance <= chi_square_quantile(_REWEIGHTING_QUANTILE, n)
    inliers = _skew_safe_join(points, best, ["group"], n_groups).filter(is_inlier)
    final = _add_whitening_matrix(
        inliers.groupBy("group").agg(*_moment_aggregates(n)),
        floors,
        _REWEIGHTING_QUANTILE,
    )
    final = materialize(final.select("group", F.struct(*fields).alias("estimate")))
    return RobustFit(final, n_groups, n)


def chi_square_quantile(share: float, degrees: int) -> float:
    """The squared distance within which this share of a normal distribution lies."""
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees) < share
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, degrees: int) -> float:
    """The distribution function, by the power series of the incomplete gamma function."""
    half = value / 2
    powers = (degrees / 2 + k for k in range(int(value) + 100))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def _skew_safe_join(
    rows: DataFrame,
    per_group: DataFrame,
    keys: list[str],
    n_groups: int,
    spread_by: str = "point",
    how: str = "inner",
) -> DataFrame:
    """Join rows with a few per group, so that no task gets all rows of a large group."""
    if n_groups <= MAX_BROADCAST_GROUPS:
        return rows.join(F.broadcast(per_group), keys, how)
    salt = unique_column_name(rows, "salt")
    salted = rows.withColumn(salt, F.pmod(F.hash(spread_by), F.lit(_N_SALTS)))
    copies = per_group.withColumn(
        salt, F.explode(F.sequence(F.lit(0), F.lit(_N_SALTS - 1)))
    )
    return salted.join(copies, [*keys, salt], how).drop(salt)


def _lower_triangle_indices(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i + 1)]


def _moment_aggregates(n: int) -> list[Column]:
    """Aggregates: the means of the coordinates and of their products."""
    means = [f"avg(point[{i}]) AS m{i}" for i in range(n)]
    products = [
        f"avg(point[{i}] * point[{j}]) AS m{i}_{j}"
        for i, j in _lower_triangle_indices(n)
    ]
    return [F.expr(moment) for moment in means + products]


def _add_whitening_matrix(
    moments: DataFrame, floors: Sequence[float], share: float
) -> DataFrame:
    """Add the whitening matrix and ``log_det`` to the moments of the innermost ``share``."""
    n = len(floors)
    # The innermost points of a normal distribution spread less than all of it, by this factor.
    scale = (
        share / _chi_square_cdf(chi_square_quantile(share, n), n + 2)
        if share < 1
        else 1.0
    )

    def covariance(i: int, j: int) -> str:
        return f"{scale}D * (m{i}_{j} - m{i} * m{j})"

    # Row by row, the Cholesky factor ``l`` and its inverse ``w`` follow from the rows above.
    for i in range(n):
        left = (
            _build_sum_sql(f"w{j}_{k} * {covariance(i, k)}" for k in range(j + 1))
            for j in range(i)
        )
        moments = moments.selectExpr(
            "*", *(f"{entry} l{i}_{j}" for j, entry in enumerate(left))
        )
        rest = f"greatest({covariance(i, i)} - {_build_sum_sql(f'pow(l{i}_{k}, 2)' for k in range(i))}, 0)"
        moments = moments.selectExpr(
            "*", f"pow({rest} + {floors[i] ** 2}D, -0.5) w{i}_{i}"
        )
        sums = [
            _build_sum_sql(f"l{i}_{k} * w{k}_{j}" for k in range(j, i))
            for j in range(i)
        ]
        moments = moments.selectExpr(
            "*", *(f"-w{i}_{i} * {sums[j]} w{i}_{j}" for j in range(i))
        )
    return moments.selectExpr(
        "*", f"-2 * {_build_sum_sql(f'ln(w{i}_{i})' for i in range(n))} log_det"
    )


def _squared_mahalanobis_distance(point: str, n: int, prefix: str = "") -> Column:
    """The squared length of a point after centering and whitening it."""
    centered = [f"(get({point}, {j}) - {prefix}m{j})" for j in range(n)]
    rows = (
        _build_sum_sql(f"{prefix}w{i}_{j} * {centered[j]}" for j in range(i + 1))
        for i in range(n)
    )
    return F.expr(_build_sum_sql(f"pow({row}, 2)" for row in rows))


def _build_sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or 0})"
