"""Statistical comparison of group means and quantile bucketing."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.joins import with_group_aggregate
from martkit.operators.ordered import with_preceding_aggregates
from martkit.sources.scratch import materialize


def z_score(confidence: float) -> float:
    """Return the two-sided normal critical value, rounded to six decimals to match z-tables."""
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    return round(NormalDist().inv_cdf((1 + confidence) / 2), 6)


def compare_means(
    samples: DataFrame,
    segment_cols: Sequence[str],
    group_col: str,
    control_group: object,
    value_col: str,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the ``lift`` of each group's mean over the control group's, per ``segment_cols``.

    ``samples`` has one row per user. The confidence interval uses the normal approximation with
    unequal variances and is null if either group has fewer than two users. ``significant`` is
    true only if the interval excludes zero.
    """
    group_stats = samples.groupBy(*segment_cols, group_col).agg(
        F.expr("count(*) AS users"),
        F.expr(f"avg({value_col}) AS mean"),
        F.expr(f"var_samp({value_col}) / count(*) AS noise"),
    )
    is_control = F.col(group_col) == F.lit(control_group)
    control_stats = F.max(F.when(is_control, F.expr("(users, mean, noise)")))
    margin_of_error = f"{z_score(confidence)}D * sqrt(noise + control.noise)"
    return (
        group_stats.withColumn(
            "control", control_stats.over(Window.partitionBy(*segment_cols))
        )
        .where(~is_control)
        .selectExpr(
            *segment_cols,
            group_col,
            "users",
            "coalesce(control.users, 0) AS control_users",
            "mean",
            "control.mean AS control_mean",
            "mean - control.mean AS lift",
            f"mean - control.mean - {margin_of_error} AS ci_low",
            f"mean - control.mean + {margin_of_error} AS ci_high",
        )
        .selectExpr("*", "coalesce(ci_low > 0 OR ci_high < 0, false) AS significant")
    )


def compute_ntile_buckets(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_buckets: int,
    row_threshold: int = 0,
) -> DataFrame:
    """Split each key's rows into ``ntile`` buckets, ordered by the non-null ``value_col``.

    Returns each bucket's 1-based number (``run``), ``size``, and ``least`` and ``greatest`` value,
    for keys with more than ``row_threshold`` rows. Duplicate values are pre-aggregated and large
    keys are ranked in slices, which avoids sorting a skewed key in a single task.
    """
    counts = materialize(df.groupBy(*keys, value_col).agg(F.expr("count(*) AS copies")))
    counts = with_group_aggregate(counts, keys, "sum(copies)", "total").where(
        f"total > {row_threshold}"
    )
    ranked = with_preceding_aggregates(
        counts, keys, [value_col], sums={"below": F.col("copies")}
    )

    def cumulative_size_expr(bucket: str) -> str:
        return f"({bucket}) * (total DIV {num_buckets}) + least({bucket}, total % {num_buckets})"

    overlap_expr = f"least(below + copies, {cumulative_size_expr('run')}) - greatest(below, {cumulative_size_expr('run - 1')})"
    return (
        ranked.selectExpr("*", f"explode(sequence(1, {num_buckets})) AS run")
        .selectExpr(*keys, "run", value_col, f"{overlap_expr} AS size")
        .where("size > 0")
        .groupBy(*keys, "run")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr(f"min({value_col}) AS least"),
            F.expr(f"max({value_col}) AS greatest"),
        )
    )
