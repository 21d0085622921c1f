"""Experiment results computed from the streamed exposure and app event logs.

Apart from the streams themselves, everything reads only the stored logs and can run at any time.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from martkit.operators.experiments import (
    Experiment,
    Metric,
    compute_daily_readout,
    get_first_exposures,
    evaluate_launch_criteria,
    compute_metric_lifts,
)
from martkit.plans.experiments import BUTTON_EXPERIMENT, METRIC_CATALOG
from martkit.plans.weblog import REPORT_DAY
from martkit.session import run_concurrently
from martkit.sources.raw import RAW_COLUMNS
from martkit.sources.scratch import materialize_if_large, release_materialized
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse
from martkit.streaming import app_events
from martkit.streaming.files import NUM_DELIVERIES, FileStream

FIRST_DAY = REPORT_DAY.replace(day=1)


def exposure_log_table(warehouse: Warehouse) -> Table:
    return warehouse.table("exposure_log", RAW_COLUMNS["experiment_exposures"])


def readout_table(
    warehouse: Warehouse, experiment: Experiment = BUTTON_EXPERIMENT
) -> Table:
    columns = """
        readout_date date, variant string, metric string, users bigint, control_users bigint,
        lift double, margin double, blocks_launch boolean"""
    return warehouse.table(f"{experiment.name}_readout", columns)


def _append_exposures(warehouse: Warehouse, exposures: DataFrame) -> DataStreamWriter:
    path = exposure_log_table(warehouse).location.path
    return exposures.writeStream.format("parquet").option("path", path)


EXPOSURE_LOG = FileStream("exposure_log", "experiment_exposures", _append_exposures)


def load_readout(
    warehouse: Warehouse,
    start_date: date = FIRST_DAY,
    end_date: date = REPORT_DAY,
    experiment: Experiment = BUTTON_EXPERIMENT,
    metrics: Sequence[Metric] = METRIC_CATALOG,
    confidence: float = 0.95,
) -> None:
    """Overwrite the daily readout so that late-arriving rows also correct earlier dates."""
    first_exposures = materialize_if_large(
        get_first_exposures(exposure_log_table(warehouse).read(), experiment)
    )
    events = app_events.event_log_table(warehouse).read()
    readout = compute_daily_readout(
        first_exposures, events, experiment, metrics, (start_date, end_date), confidence
    )
    readout_table(warehouse, experiment).replace(readout)
    release_materialized(first_exposures)


def compute_lifts(
    warehouse: Warehouse,
    experiment: Experiment = BUTTON_EXPERIMENT,
    metrics: Sequence[Metric] = METRIC_CATALOG,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the lift per assigned variant and metric over the entire event log."""
    events = app_events.event_log_table(warehouse).read()
    return compute_metric_lifts(events, experiment, metrics, confidence)


def compute_launch_decisions(
    warehouse: Warehouse,
    experiment: Experiment = BUTTON_EXPERIMENT,
    metrics: Sequence[Metric] = METRIC_CATALOG,
    confidence: float = 0.95,
) -> DataFrame:
    """Determine whether each variant can launch, based on the results of ``compute_lifts``."""
    return evaluate_launch_criteria(
        compute_lifts(warehouse, experiment, metrics, confidence), metrics
    )


def experiment_stream_readout(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = BUTTON_EXPERIMENT,
    metrics: Sequence[Metric] = METRIC_CATALOG,
) -> DataFrame:
    """Replay the streams and return daily cumulative lifts and guardrail failures.

    Only events at or after a user's first exposure count. Users who were never exposed, or were
    exposed to multiple variants, are excluded.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    replays = [
        stream.deliveries(warehouse) for stream in (EXPOSURE_LOG, app_events.EVENT_LOG)
    ]
    for _ in range(NUM_DELIVERIES):
        run_concurrently(spark, *(partial(next, replay) for replay in replays))
        load_readout(warehouse, experiment=experiment, metrics=metrics)
    return readout_table(warehouse, experiment).read()
