"""Gap filling for time series. Periods are integers or dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_fill_periods(
    df: DataFrame, keys: Sequence[str], period_col: str, last_period: object, into: str
) -> DataFrame:
    """Forward-fill each row until its key's next row, or through ``last_period``.

    The ``into`` column holds the filled period, and ``period_col`` keeps the source row's period.
    Rows after ``last_period`` are dropped.
    """
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return (
        df.where(F.col(period_col) <= F.lit(last_period))
        .withColumn("_until", F.coalesce(next_period - 1, F.lit(last_period)))
        .withColumn(into, F.expr(f"explode(sequence({period_col}, _until))"))
        .drop("_until")
    )


def fill_missing_dates(
    daily_df: DataFrame, date_col: str, observed: str = "true"
) -> DataFrame:
    """Return one row per date, from the first to the last date on which ``observed`` is true.

    ``daily_df`` must have at most one row per date. On missing dates, numeric columns are 0 and
    other columns are null. The input size is bounded by the number of dates, so it is aggregated
    into a single row, which avoids recomputing it to find the date range.
    """
    observed_date = f"if({observed}, {date_col}, NULL)"
    value_cols = [name for name in daily_df.columns if name != date_col]
    calendar = daily_df.agg(
        F.expr(f"sequence(min({observed_date}), max({observed_date})) AS days"),
        F.expr(
            f"map_from_entries(collect_list(({date_col}, struct({', '.join(value_cols)})))) AS known"
        ),
    )
    return (
        calendar.selectExpr(f"explode(days) AS {date_col}", "known")
        .selectExpr(date_col, f"known[{date_col}] AS found")
        .selectExpr(date_col, "found.*")
        .fillna(0)
    )
