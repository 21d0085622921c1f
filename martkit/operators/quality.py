"""Data quality checks. Each returns a report with a ``passed`` column instead of raising."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.numbers import to_decimal_literal
from martkit.operators.joins import should_range_partition
from martkit.operators.periods import fill_missing_dates
from martkit.operators.rollups import OVERALL_LEVEL

_MAX_REPORTED_FAILURES = 5


class DataQualityError(Exception):
    """Raised when a check fails and the caller treats failures as fatal."""


def raise_on_failed_checks(report: DataFrame) -> DataFrame:
    """Raise if any check failed, otherwise return the report. A null ``passed`` is ignored."""
    failures = report.where("NOT passed").take(_MAX_REPORTED_FAILURES)
    if failures:
        raise DataQualityError(
            "failed checks: " + "; ".join(str(r.asDict()) for r in failures)
        )
    return report


@dataclass(frozen=True)
class ColumnCheck:
    """A named rule for one column. ``offends`` builds a predicate that matches invalid values."""

    name: str
    column: str
    offends: Callable[[Column], Column]


def not_null(column: str) -> ColumnCheck:
    return ColumnCheck("not_null", column, F.isnull)


def has_format(column: str, pattern: str) -> ColumnCheck:
    """Require non-null values to match a regular expression."""
    return ColumnCheck("format", column, lambda value: ~value.rlike(pattern))


def parses_with(column: str, parse: Callable[[Column], Column]) -> ColumnCheck:
    """Require non-null values to parse to a non-null result."""
    return ColumnCheck(
        "format", column, lambda value: F.isnotnull(value) & F.isnull(parse(value))
    )


def one_of(column: str, allowed_values: Sequence[str]) -> ColumnCheck:
    """Require non-null values to be in ``allowed_values``."""
    return ColumnCheck("enum", column, lambda value: ~value.isin(*allowed_values))


def check_columns(
    df: DataFrame, table_name: str, checks: Sequence[ColumnCheck]
) -> DataFrame:
    """Count the rows that violate each check in a single scan."""
    results = [
        F.struct(
            F.lit(check.name),
            F.lit(f"{table_name}.{check.column}"),
            F.count_if(check.offends(F.col(check.column))),
            F.expr("count(*)"),
        )
        for check in checks
    ]
    return (
        df.agg(F.array(*results).alias("results"))
        .selectExpr("inline(results) AS (check_name, subject, observed, row_count)")
        .selectExpr("*", "observed = 0 AS passed")
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row report of null and duplicate primary keys."""
    return (
        _count_rows_per_key(df, keys)
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(if(has_null, copies, 0)), 0) AS null_key_rows",
            "count_if(copies > 1 AND NOT has_null) AS duplicate_keys",
            "coalesce(sum(if(has_null, 0, copies - 1)), 0) AS surplus_rows",
        )
        .selectExpr("*", "null_key_rows = 0 AND duplicate_keys = 0 AS passed")
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their row count in ``copies``."""
    return (
        _count_rows_per_key(df, keys).where("copies > 1 OR has_null").drop("has_null")
    )


def check_rollup(
    mart: DataFrame, period_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Check that no row exceeds the overall value, per period, aggregation level and measure.

    A period with no overall row fails.
    """
    overall_expr = (
        f"max(if(aggregation_level = '{OVERALL_LEVEL}', largest_value, NULL))"
    )
    return (
        mart.unpivot(
            [*period_cols, "aggregation_level"], list(measures), "measure", "value"
        )
        .groupBy(*period_cols, "aggregation_level", "measure")
        .agg(
            F.expr("max(value) AS largest_value"), F.expr("sum(value) AS summed_value")
        )
        .selectExpr(
            "* EXCEPT (largest_value, summed_value)",
            f"{overall_expr} OVER (PARTITION BY {', '.join([*period_cols, 'measure'])}) AS overall_value",
            "largest_value",
            "summed_value",
        )
        .where(f"aggregation_level != '{OVERALL_LEVEL}'")
        .selectExpr("*", "coalesce(overall_value >= largest_value, false) AS passed")
    )


def check_period_change(
    df: DataFrame, date_col: str, lag_days: int, tolerance: float
) -> DataFrame:
    """Check that each date's row count is within ``tolerance`` of the count ``lag_days`` earlier.

    ``passed`` is null for the first ``lag_days`` dates, which have no baseline.
    """
    daily_df = fill_missing_dates(
        df.groupBy(date_col).agg(F.expr("count(*) AS hits")), date_col
    )
    prior_hits = f"lag(hits) OVER (PARTITION BY pmod(unix_date({date_col}), {lag_days}) ORDER BY {date_col})"
    return daily_df.selectExpr("*", f"{prior_hits} AS prior_hits").selectExpr(
        "*",
        "try_divide(hits, prior_hits) AS ratio",
        f"abs(hits - prior_hits) <= prior_hits * {to_decimal_literal(tolerance)} AS passed",
    )


def check_daily_volume(
    df: DataFrame, date_col: str, conditions: Mapping[str, Column], floor: int
) -> DataFrame:
    """Check that more than ``floor`` rows match each named condition on every date."""
    daily_df = fill_missing_dates(
        _count_daily_matches(df, date_col, conditions), date_col
    )
    return _explode_subject_counts(daily_df, conditions).selectExpr(
        date_col, "subject", "matching AS observed", f"matching > {floor} AS passed"
    )


def check_daily_share(
    df: DataFrame,
    date_col: str,
    conditions: Mapping[str, Column],
    threshold: float,
    weight: str = "1",
) -> DataFrame:
    """Check that each condition's share of hits exceeds ``threshold`` on every date with data.

    ``weight`` is a SQL expression for the number of hits that a row represents.
    """
    return _explode_subject_counts(
        _count_daily_matches(df, date_col, conditions, weight), conditions
    ).selectExpr(
        date_col,
        "subject",
        "hits",
        "matching",
        "matching / hits AS observed",
        f"matching > hits * {to_decimal_literal(threshold)} AS passed",
    )


def check_array_lengths(
    df: DataFrame, group_cols: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Check that all arrays in each group have the same length. Nulls have length -1 and fail."""
    sizes = f"array({', '.join(f'coalesce(size({name}), -1)' for name in array_cols)})"
    return (
        df.groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"min(array_min({sizes})) AS shortest"),
            F.expr(f"max(array_max({sizes})) AS longest"),
        )
        .selectExpr("*", "shortest = longest AND shortest >= 0 AS passed")
    )


def reconcile(
    left: DataFrame, right: DataFrame, keys: Sequence[str], side_names: tuple[str, str]
) -> DataFrame:
    """Compare two computations of a metric by key. Each input has the keys and one value column.

    ``status`` is ``equal``, ``different``, or ``missing_<name>`` for the side that lacks the key.
    """
    (left_col,), (right_col,) = (
        [c for c in side.columns if c not in keys] for side in (left, right)
    )
    status = f"""
        CASE WHEN _in_left IS NULL THEN 'missing_{side_names[0]}'
             WHEN _in_right IS NULL THEN 'missing_{side_names[1]}'
             ELSE if({left_col} <=> {right_col}, 'equal', 'different') END"""
    return (
        left.selectExpr("*", "true AS _in_left")
        .join(right.selectExpr("*", "true AS _in_right"), list(keys), "full")
        .selectExpr(*keys, left_col, right_col, f"{status} AS status")
    )


def compare_entries(
    expected_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    in_ranges: bool = False,
) -> DataFrame:
    """Compare stored entries with expected ones, using null-safe equality on keys and ``value``.

    Returns one row per key found on either side, with its ``expected`` and ``stored`` entry counts
    and each side's value. ``differs`` is true if the key is on both sides and any stored row has a
    different value. Expected rows are deduplicated by key, keeping the smallest value (nulls last).

    Set ``in_ranges`` when many entries share their leading keys and value, such as a visitor's
    events. Range partitioning keeps them adjacent, so the shuffle data compresses much better.
    """
    sides = [
        df.selectExpr(*keys, f"struct(value) AS {name}")
        for name, df in (("wanted", expected_df), ("found", stored_df))
    ]
    entries = sides[0].unionByName(sides[1], allowMissingColumns=True)
    if in_ranges and should_range_partition(entries, keys):
        entries = entries.sortWithinPartitions(*keys).repartitionByRange(*keys)
    min_expected = (
        "min_by(wanted, if(wanted IS NULL, NULL, (wanted.value IS NULL, wanted.value)))"
    )
    return (
        entries.groupBy(*keys)
        .agg(
            F.expr("least(count(wanted), 1) AS expected"),
            F.expr("count(found) AS stored"),
            F.expr(f"{min_expected} AS wanted"),
            F.expr(f"if(min(found) = {min_expected}, max(found), min(found)) AS found"),
        )
        .selectExpr(
            *keys,
            "expected",
            "stored",
            "wanted.value AS expected_value",
            "found.value AS stored_value",
            "coalesce(wanted != found, false) AS differs",
        )
    )


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS copies"), F.expr(f"{has_null} AS has_null")
    )


def _count_daily_matches(
    df: DataFrame, date_col: str, conditions: Mapping[str, Column], weight: str = "1"
) -> DataFrame:
    counts = [
        F.sum(F.when(condition, F.expr(weight)).otherwise(0))
        for condition in conditions.values()
    ]
    return df.groupBy(date_col).agg(
        F.expr(f"sum({weight}) AS hits"), F.array(counts).alias("counts")
    )


def _explode_subject_counts(
    daily_df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    exploded = daily_df.select(
        "*", F.posexplode(F.lit(list(conditions))).alias("index", "subject")
    )
    return exploded.selectExpr("*", "coalesce(counts[index], 0) AS matching")
