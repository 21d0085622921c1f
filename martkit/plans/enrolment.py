"""Incrementally maintained enrolment roster for a device-targeted experiment.

A user is enrolled as of their first hit on an eligible device on or after the start date. A later
batch may enrol a user or backdate their enrolment, but never removes them or changes their variant.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.experiments import Experiment
from martkit.plans.experiments import BUTTON_EXPERIMENT, MOBILE_SYSTEMS
from martkit.plans.weblog import (
    filter_by_event_date,
    filter_signed_in,
    join_device_attributes,
)
from martkit.sources.keyed import KeyedTable
from martkit.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ExperimentTargeting:
    """An experiment with its start date and eligible operating systems."""

    experiment: Experiment
    start: date
    systems: Sequence[str]


MOBILE_BUTTON_TARGETING = ExperimentTargeting(
    BUTTON_EXPERIMENT, date(2023, 1, 1), MOBILE_SYSTEMS
)


def roster_table(
    warehouse: Warehouse, targeting: ExperimentTargeting = MOBILE_BUTTON_TARGETING
) -> KeyedTable:
    schema = "user_id string, status string, variant string, enrolled_at timestamp_ntz"
    return warehouse.keyed_table(
        f"{targeting.experiment.name}_roster", schema, "user_id"
    )


def upsert_roster(
    warehouse: Warehouse,
    after: date | None = None,
    through: date | None = None,
    targeting: ExperimentTargeting = MOBILE_BUTTON_TARGETING,
) -> None:
    """Upsert the roster, reading only the hits with ``load_date`` in ``(after, through]``."""
    hits = filter_signed_in(warehouse.raw.read("web_events"))
    if after:
        hits = hits.where(F.col("load_date") > after)
    if through:
        hits = hits.where(F.col("load_date") <= through)
    first_hits = filter_by_event_date(hits, targeting.start).groupBy(
        "user_id", "device_id"
    )
    first_hits = first_hits.agg(F.expr("min(event_ts) AS enrolled_at"))
    first_hits = join_device_attributes(first_hits, warehouse.raw, ["os_type"], "inner")
    eligible_hits = first_hits.where(F.col("os_type").isin(*targeting.systems))
    updates = eligible_hits.unionByName(
        hits.select("user_id"), allowMissingColumns=True
    )

    def merge_updates(existing: DataFrame) -> DataFrame:
        users = existing.unionByName(updates, allowMissingColumns=True).groupBy(
            "user_id"
        )
        users = users.agg(
            F.expr(
                "bool_or(enrolled_at IS NOT NULL OR status = 'not_allocated') AS eligible"
            ),
            F.expr("max(variant) AS kept"),
            F.expr("min(enrolled_at) AS since"),
        )
        assignments = targeting.experiment.assign(users, F.col("since").isNotNull())
        return assignments.withColumn(
            "variant", F.coalesce("kept", "variant")
        ).selectExpr(
            "user_id",
            """CASE WHEN variant IS NOT NULL THEN 'enrolled'
                    WHEN eligible THEN 'not_allocated' ELSE 'ineligible' END AS status""",
            "variant",
            "if(variant IS NULL, NULL, since) AS enrolled_at",
        )

    roster_table(warehouse, targeting).upsert(hits, merge_updates)


def targeted_experiment_enrolment(
    spark: SparkSession,
    data_dir: str,
    targeting: ExperimentTargeting = MOBILE_BUTTON_TARGETING,
    cutoff_date: date = date(2023, 1, 24),
) -> DataFrame:
    """Load the roster through ``cutoff_date``, upsert the later batches and return the result."""
    warehouse = Warehouse.scratch(spark, data_dir)
    upsert_roster(warehouse, through=cutoff_date, targeting=targeting)
    upsert_roster(warehouse, after=cutoff_date, targeting=targeting)
    return roster_table(warehouse, targeting).read()
