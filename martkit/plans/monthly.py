"""Monthly reduced fact tables, which store a month of daily counts in one row per user or host.

They are much smaller than the hit log, which makes multi-year analyses affordable. The first array
element is the first of the month, and days that are inactive or not yet loaded are 0. Hits are not
deduplicated.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.quality import check_array_lengths, raise_on_failed_checks
from martkit.operators.reduced import MonthlyArrays, aggregate_daily_totals
from martkit.plans.audit import enforce_checks
from martkit.plans.weblog import ONE_DAY, REPORT_DAY, user_hits
from martkit.sources.raw import RawTables
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

HITS_METRIC = "site_hits"

# Inactive days and days not yet loaded are both stored as 0, so markers track which were loaded.
_REBUILT_THROUGH_MARKER = "_rebuilt_through"
_LOADED_MARKER = "_loaded"


@dataclass(frozen=True)
class ReducedFact:
    """A table of monthly arrays aggregated from signed-in users' hits, partitioned by month."""

    name: str
    columns: str
    arrays: MonthlyArrays

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.name, self.columns, "month_start")

    def hits(self, raw: RawTables, first_day: date | None, last_day: date) -> DataFrame:
        hits = user_hits(raw, first_day, last_day).withColumn(
            "metric_name", F.lit(HITS_METRIC)
        )
        return hits.dropna(subset=list(self.arrays.keys))

    def holds(self, warehouse: Warehouse, day: date) -> bool:
        """Return whether the day was included in the last rebuild or has been loaded since."""
        table_dir = self.table(warehouse).location
        is_rebuilt = any(
            str(day) <= last_day
            for last_day in (table_dir / _REBUILT_THROUGH_MARKER).names()
        )
        return is_rebuilt or (table_dir / _LOADED_MARKER / str(day)).exists()

    def check(self, df: DataFrame) -> DataFrame:
        return check_array_lengths(df, ["month_start"], list(self.arrays.counts))


REDUCED_FACTS = {
    "users": ReducedFact(
        "array_metrics",
        "user_id string, month_start date, metric_name string, metric_array array<bigint>",
        MonthlyArrays(["user_id", "metric_name"], {"metric_array": "count(*)"}),
    ),
    "hosts": ReducedFact(
        "host_activity_reduced",
        "month_start date, host string, hit_array array<bigint>, unique_visitors array<bigint>",
        MonthlyArrays(
            ["host"],
            {"hit_array": "count(*)", "unique_visitors": "count(DISTINCT user_id)"},
        ),
    ),
}


def rebuild_arrays(warehouse: Warehouse, day: date, subject: str = "users") -> None:
    """Rebuild the user or host reduced fact table from all hits through ``day``."""
    fact = REDUCED_FACTS[subject]
    hits = fact.hits(warehouse.raw, None, day)
    staged = fact.table(warehouse).stage(
        fact.arrays.build(hits, "event_date"), gather=False
    )
    (staged.files / _REBUILT_THROUGH_MARKER / str(day)).make_folder()
    staged.publish()


def load_arrays(warehouse: Warehouse, day: date, subject: str = "users") -> None:
    """Upsert one day's counts into the month's partition, publishing only if array lengths match."""
    fact = REDUCED_FACTS[subject]
    hits = fact.hits(warehouse.raw, day, day)
    fact.table(warehouse).merge(
        [day.replace(day=1)],
        lambda existing: fact.arrays.upsert_day(existing, hits, day),
        audit=lambda merged: raise_on_failed_checks(fact.check(merged)),
    )
    (fact.table(warehouse).location / _LOADED_MARKER / str(day)).make_folder()


def read_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return total site hits per day, aggregated from the stored user arrays."""
    user_arrays = REDUCED_FACTS["users"].table(warehouse).read()
    return aggregate_daily_totals(
        user_arrays, ["metric_name"], "metric_array", "event_date", "metric_sum"
    )


def audit_arrays(
    warehouse: Warehouse, subject: str = "users", strict: bool = False
) -> DataFrame:
    """Check that all stored arrays within each month have the same length."""
    fact = REDUCED_FACTS[subject]
    return enforce_checks(fact.check(fact.table(warehouse).read()), strict)


def array_metrics_upsert(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Upsert one day into the stored table and return each user's daily hits by month."""
    return _load_and_read_arrays(Warehouse.scratch(spark, data_dir), day, "users")


def host_activity_reduced_upsert(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Upsert one day and return each host's daily hits and unique visitors by month."""
    return _load_and_read_arrays(Warehouse.scratch(spark, data_dir), day, "hosts")


def daily_totals_from_arrays(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return total site hits per day, computed from the monthly user arrays, not the hit log."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_arrays(warehouse, day)
    return read_daily_totals(warehouse)


def check_metric_arrays(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Check that each month's stored arrays have equal lengths, as element-wise sums require."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rebuild_arrays(warehouse, day)
    return audit_arrays(warehouse)


def _load_and_read_arrays(warehouse: Warehouse, day: date, subject: str) -> DataFrame:
    rebuild_arrays(warehouse, day - ONE_DAY, subject)
    load_arrays(warehouse, day, subject)
    fact = REDUCED_FACTS[subject]
    string_columns = {name: F.array_join(name, ",") for name in fact.arrays.counts}
    return fact.table(warehouse).read().withColumns(string_columns)
