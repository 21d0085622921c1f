"""The signup-button experiment and the mobile feature gate, from assignment to launch decision.

The event log does not record variants, so they are recomputed from user ids. Duplicate events
count once, and an enrolled user with no events for a metric contributes zero to it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.experiments import (
    Experiment,
    FeatureGate,
    Metric,
    Variant,
    audit_exposures,
    check_sample_ratio,
    summarize_daily_exposures,
    evaluate_launch_criteria,
    compute_metric_lifts,
    compute_user_metrics,
)
from martkit.plans.tasks import TASK_LOG
from martkit.plans.weblog import filter_signed_in, join_device_attributes
from martkit.sources.raw import RawTables
from martkit.sources.tables import Table
from martkit.sources.warehouse import Warehouse

# Paragraph text shown with each button colour.
_PARAGRAPH_TEXT_BY_COLOUR = {
    "blue": "Ocean wave",
    "red": "Red wedding",
    "green": "Forest green",
    "orange": "Florida sunshine",
}
BUTTON_EXPERIMENT = Experiment(
    name="lesson_button",
    variants=[
        Variant(colour, 1, {"button_color": colour, "paragraph_text": text})
        for colour, text in _PARAGRAPH_TEXT_BY_COLOUR.items()
    ],
    control="blue",
    allocation=0.8,
    defaults={
        "button_color": "green",
        "paragraph_text": _PARAGRAPH_TEXT_BY_COLOUR["green"],
    },
)
EVEN_TASK_COLOURS = ("red", "orange")

SIGNUP_VISITS = Metric("visited_signup", "visited_signup")
ACTIVE_DAYS = Metric("active_days", None)
METRIC_CATALOG = (
    SIGNUP_VISITS,
    Metric("signup", "signup", guardrail=True),
    Metric("purchase", "purchase", guardrail=True),
)

MOBILE_GATE = FeatureGate(rollout=0.5, holdout=0.05)
MOBILE_SYSTEMS = ("Drovid", "Pomos Touch")


def assignments_table(
    warehouse: Warehouse, experiment: Experiment = BUTTON_EXPERIMENT
) -> Table:
    parameter_columns = [f"{name} string" for name in experiment.defaults]
    schema = ", ".join(
        ["user_id string, enrolled boolean, variant string", *parameter_columns]
    )
    return warehouse.table(f"{experiment.name}_assignments", schema)


def build_assignments(raw: RawTables, experiment: Experiment) -> DataFrame:
    """Return every app user with their assigned variant, if any, and parameter values."""
    users = filter_signed_in(raw.read("app_events")).select("user_id").distinct()
    return experiment.with_parameters(experiment.assign(users))


def load_assignments(
    warehouse: Warehouse, experiment: Experiment = BUTTON_EXPERIMENT
) -> None:
    """Create or replace an experiment's assignments table."""
    assignments_table(warehouse, experiment).replace(
        build_assignments(warehouse.raw, experiment)
    )


def experiment_assignment(
    spark: SparkSession, data_dir: str, experiment: Experiment = BUTTON_EXPERIMENT
) -> DataFrame:
    """Load and return each user's enrolment status, variant and parameter values."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_assignments(warehouse, experiment)
    return assignments_table(warehouse, experiment).read()


def variant_task_content(
    spark: SparkSession, data_dir: str, experiment: Experiment = BUTTON_EXPERIMENT
) -> DataFrame:
    """Return the non-deleted tasks shown per button colour (by id parity), with viewer counts."""
    raw = RawTables(spark, data_dir)
    audiences = (
        build_assignments(raw, experiment)
        .groupBy("button_color")
        .agg(F.expr("count(*) AS viewers"))
        .withColumn("is_even", F.col("button_color").isin(*EVEN_TASK_COLOURS))
    )
    tasks = TASK_LOG.live(TASK_LOG.fold(raw.read("task_changes")))
    tasks = tasks.selectExpr("task_id", "task_id % 2 = 0 AS is_even")
    # Safe to broadcast: at most one row per variant, plus one for the default.
    visible_tasks = tasks.join(F.broadcast(audiences), "is_even")
    return visible_tasks.select("button_color", "task_id", "viewers")


def feature_gate_holdout(
    spark: SparkSession,
    data_dir: str,
    gate: FeatureGate = MOBILE_GATE,
    systems: Sequence[str] = MOBILE_SYSTEMS,
) -> DataFrame:
    """Return each user's gate status and reason. Any hit from ``systems`` makes a user eligible."""
    raw = RawTables(spark, data_dir)
    user_devices = (
        filter_signed_in(raw.read("web_events"))
        .select("user_id", "device_id")
        .distinct()
    )
    devices_with_os = join_device_attributes(user_devices, raw, ["os_type"])
    is_eligible = F.count_if(F.col("os_type").isin(*systems)) > 0
    users = devices_with_os.groupBy("user_id").agg(
        gate.reason(F.col("user_id"), is_eligible).alias("reason")
    )
    return users.selectExpr("*", "reason = 'rollout' AS gate_open")


def variant_primary_metrics(
    spark: SparkSession, data_dir: str, experiment: Experiment = BUTTON_EXPERIMENT
) -> DataFrame:
    """Return the user count, mean daily active users and signup page visits per variant."""
    events = RawTables(spark, data_dir).read("app_events")
    num_days = events.selectExpr(
        "datediff(date(max(event_ts)), date(min(event_ts))) + 1"
    ).scalar()
    return (
        experiment.assign(compute_user_metrics(events, [ACTIVE_DAYS, SIGNUP_VISITS]))
        .where("enrolled")
        .groupBy("variant")
        .agg(
            F.expr("count(*) AS users"),
            F.expr("sum(active_days) AS mean_dau"),
            F.expr("sum(visited_signup) AS visited_signup"),
            F.expr("count_if(visited_signup > 0) AS signup_visitors"),
            F.expr("avg(visited_signup) AS visits_per_user"),
        )
        .withColumn("mean_dau", F.col("mean_dau") / num_days)
    )


def experiment_lift(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = BUTTON_EXPERIMENT,
    metrics: Sequence[Metric] = (*METRIC_CATALOG, ACTIVE_DAYS),
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each variant's absolute lift over control per metric, with a confidence interval."""
    events = RawTables(spark, data_dir).read("app_events")
    lifts = compute_metric_lifts(events, experiment, metrics, confidence)
    reordered = lifts.selectExpr("variant", "* EXCEPT (variant)")
    return reordered.withColumnRenamed("mean", "variant_mean")


def guardrail_verdict(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = BUTTON_EXPERIMENT,
    metrics: Sequence[Metric] = METRIC_CATALOG,
    confidence: float = 0.95,
) -> DataFrame:
    """Mark each variant as launchable only if no guardrail metric regressed significantly."""
    events = RawTables(spark, data_dir).read("app_events")
    decisions = evaluate_launch_criteria(
        compute_metric_lifts(events, experiment, metrics, confidence), metrics
    )
    array_columns = ("failed_guardrails", "improved_metrics")
    return decisions.withColumns(
        {name: F.array_join(name, ",") for name in array_columns}
    )


def exposure_diagnostics(
    spark: SparkSession, data_dir: str, experiment: Experiment = BUTTON_EXPERIMENT
) -> DataFrame:
    """Count daily events and users per experiment group to detect logging gaps."""
    return summarize_daily_exposures(
        RawTables(spark, data_dir).read("app_events"), experiment
    )


def experiment_sample_ratio(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = BUTTON_EXPERIMENT,
    confidence: float = 0.999,
) -> DataFrame:
    """Check the variants for sample ratio mismatch (SRM), which invalidates lift estimates."""
    assignments = build_assignments(RawTables(spark, data_dir), experiment)
    return check_sample_ratio(assignments, experiment, confidence)


def exposure_assignment_audit(
    spark: SparkSession, data_dir: str, experiment: Experiment = BUTTON_EXPERIMENT
) -> DataFrame:
    """Compare each user's assigned variant with their logged exposures.

    Enrolled users are ``unexposed``, ``matched``, ``mismatched`` or ``mixed``. Other users are
    ``not_enrolled``, or ``leaked`` if they were exposed to a variant anyway.
    """
    raw = RawTables(spark, data_dir)
    return audit_exposures(
        raw.read("app_events"), raw.read("experiment_exposures"), experiment
    )
