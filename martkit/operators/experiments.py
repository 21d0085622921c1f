"""Experiments and feature gates: user assignment, exposure checks and metric analysis.

Assignment is based on a hash of the user ID, so it needs no join and is stable across runs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.labels import first_matching_label
from martkit.functions.numbers import fraction_to_bucket_count, hash_bucket
from martkit.operators.joins import join_dimension
from martkit.operators.statistics import compare_means, z_score


@dataclass(frozen=True)
class Variant:
    """An experiment arm, with its relative traffic weight and parameter overrides."""

    name: str
    weight: float
    parameters: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Experiment:
    """An experiment that enrols the ``allocation`` fraction of users and assigns them to variants.

    Enrolment and variant assignment use different salts, so increasing the allocation never
    reassigns an enrolled user. ``defaults`` declares the parameters and their default values.
    """

    name: str
    variants: Sequence[Variant]
    control: str
    allocation: float = 1.0
    defaults: Mapping[str, str] = field(default_factory=dict)
    enrolment_salt: str = "enrol"

    def __post_init__(self) -> None:
        if self.control not in [variant.name for variant in self.variants]:
            raise ValueError(f"the control {self.control} is not one of the variants")
        if any(variant.weight <= 0 for variant in self.variants):
            raise ValueError("every variant needs a positive weight")

    def assign(self, users: DataFrame, eligible: Column | None = None) -> DataFrame:
        """Add ``enrolled`` and ``variant`` columns to a DataFrame with a ``user_id``.

        If ``eligible`` is given, only users for whom it is true can be enrolled.
        """
        user_id = F.col("user_id")
        enrolled = hash_bucket(self.enrolment_salt, user_id) < fraction_to_bucket_count(
            self.allocation
        )
        if eligible is not None:
            enrolled &= eligible.eqNullSafe(True)
        bucket = hash_bucket(self.name, user_id)
        bounds = list(accumulate(variant.weight for variant in self.variants))
        variant = first_matching_label(
            (variant.name, bucket < fraction_to_bucket_count(bound / bounds[-1]))
            for variant, bound in zip(self.variants, bounds)
        )
        return users.withColumns(
            {"enrolled": enrolled, "variant": F.when(enrolled, variant)}
        )

    def with_parameters(self, assignments: DataFrame) -> DataFrame:
        """Add one column per parameter to a DataFrame with a ``variant``."""
        is_variant = {
            variant.name: F.col("variant") == variant.name for variant in self.variants
        }
        columns = {}
        for name, default in self.defaults.items():
            overriding_variants = [
                variant for variant in self.variants if name in variant.parameters
            ]
            rules = [
                (variant.parameters[name], is_variant[variant.name])
                for variant in overriding_variants
            ]
            columns[name] = first_matching_label(rules, default)
        return assignments.withColumns(columns)


@dataclass(frozen=True)
class FeatureGate:
    """A feature flag enabled for a ``rollout`` fraction of eligible users, excluding a ``holdout``."""

    rollout: float
    holdout: float = 0.0
    rollout_salt: str = "gate"
    holdout_salt: str = "holdout"

    def reason(self, user_id: Column, eligible: Column) -> Column:
        """Return ``ineligible``, ``holdout``, ``rollout`` or ``waiting``; only ``rollout`` passes."""
        rules = [
            ("ineligible", ~eligible),
            (
                "holdout",
                hash_bucket(self.holdout_salt, user_id)
                < fraction_to_bucket_count(self.holdout),
            ),
            (
                "rollout",
                hash_bucket(self.rollout_salt, user_id)
                < fraction_to_bucket_count(self.rollout),
            ),
        ]
        return first_matching_label(rules, "waiting")


@dataclass(frozen=True)
class Metric:
    """A per-user metric where higher is better.

    Counts the user's events named ``event_name``, or their active days if it is None. A variant
    with a significant regression on a ``guardrail`` metric must not be launched.
    """

    name: str
    event_name: str | None
    guardrail: bool = False


def compute_user_metrics(events: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return one row per non-null ``user_id`` with a column per metric, ignoring duplicate events.

    Events need ``event_name`` and ``event_ts``. Events that no metric counts by name are reduced to
    their date before the shuffle.
    """
    event_name = F.col("event_name")
    is_counted = event_name.isin(
        [m.event_name for m in metrics if m.event_name is not None]
    )
    # Deduplicate with ``groupBy`` because ``distinct`` does not support map columns.
    distinct_events = (
        events.where("user_id IS NOT NULL")
        .withColumn("event", F.when(is_counted, F.expr("struct(* EXCEPT (user_id))")))
        .groupBy("user_id", F.expr("CAST(event_ts AS date) AS day"), "event")
        .count()
        .selectExpr("user_id", "day", "event.event_name")
    )

    def aggregate_metric(metric: Metric) -> Column:
        if metric.event_name is None:
            return F.expr("CAST(size(collect_set(day)) AS bigint)")
        return F.count_if(event_name == metric.event_name)

    return distinct_events.groupBy("user_id").agg(
        *(aggregate_metric(m).alias(m.name) for m in metrics)
    )


def compute_metric_lifts(
    events: DataFrame,
    experiment: Experiment,
    metrics: Sequence[Metric],
    confidence: float,
) -> DataFrame:
    """Compute each variant's lift over control per metric, with the user as the unit of analysis."""
    users = experiment.assign(compute_user_metrics(events, metrics)).where("enrolled")
    samples = users.unpivot(
        "variant", [metric.name for metric in metrics], "metric", "value"
    )
    return compare_means(
        samples, ["metric"], "variant", experiment.control, "value", confidence
    )


def evaluate_launch_criteria(lifts: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return each variant's failed guardrails, improved metrics and launch decision."""
    metric = F.col("metric")
    is_guardrail = metric.isin([m.name for m in metrics if m.guardrail])

    def collect_metrics_where(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, metric)))

    return (
        lifts.groupBy("variant")
        .agg(
            collect_metrics_where(is_guardrail & F.expr("ci_high < 0")).alias(
                "failed_guardrails"
            ),
            collect_metrics_where(F.expr("ci_low > 0")).alias("improved_metrics"),
        )
        .selectExpr("*", "size(failed_guardrails) = 0 AS launch")
    )


def check_sample_ratio(
    assignments: DataFrame, experiment: Experiment, confidence: float
) -> DataFrame:
    """Check for sample ratio mismatch (SRM) between enrolled users and the variant weights.

    ``z_score`` treats each variant's user count as binomial. Variants with no users still get a row.
    """
    total_weight = sum(variant.weight for variant in experiment.variants)
    variant_counts = [
        F.struct(
            F.lit(variant.name),
            F.count_if(F.col("variant") == variant.name),
            F.lit(variant.weight / total_weight),
            F.count("variant"),
        )
        for variant in experiment.variants
    ]
    z_score_sql = (
        "try_divide(users - share * enrolled, sqrt(enrolled * share * (1 - share)))"
    )
    return (
        assignments.agg(F.array(*variant_counts).alias("counts"))
        .selectExpr("inline(counts) AS (variant, users, share, enrolled)")
        .selectExpr(
            "variant",
            "users",
            "share * enrolled AS expected_users",
            f"{z_score_sql} AS z_score",
        )
        .selectExpr("*", f"abs(z_score) <= {z_score(confidence)}D AS passed")
    )


def summarize_daily_exposures(events: DataFrame, experiment: Experiment) -> DataFrame:
    """Count rows, distinct events and users per variant and date, including unassigned traffic."""
    user_days = (
        events.groupBy(*events.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("user_id", F.expr("CAST(event_ts AS date) AS event_date"))
        .agg(
            F.expr("sum(copies) AS logged_rows"), F.expr("count(*) AS distinct_events")
        )
        .selectExpr(
            "*", "event_date = min(event_date) OVER (PARTITION BY user_id) AS is_first"
        )
    )
    variant_sql = (
        "if(user_id IS NULL, 'no_user', coalesce(variant, 'not_enrolled')) AS variant"
    )
    running_total_sql = "sum(new_users) OVER (PARTITION BY variant ORDER BY event_date)"
    return (
        experiment.assign(user_days)
        .groupBy(F.expr(variant_sql), "event_date")
        .agg(
            F.expr("sum(logged_rows) AS logged_rows"),
            F.expr("sum(distinct_events) AS distinct_events"),
            F.expr("count(user_id) AS users"),
            F.expr("count(user_id) FILTER (WHERE is_first) AS new_users"),
        )
        .selectExpr("*", f"{running_total_sql} AS cumulative_users")
    )


def audit_exposures(
    users: DataFrame, exposures: DataFrame, experiment: Experiment
) -> DataFrame:
    """Reconcile each user's assigned variant with the variants recorded in the exposure log.

    Returns one row with a ``status`` for every ``user_id`` in ``users`` or the experiment's exposures.
    """
    logged = _filter_exposures(exposures, experiment).select(
        "exposure_id", "user_id", "variant", "exposed_at"
    )
    by_variant = logged.distinct().groupBy("user_id", F.col("variant").alias("shown"))
    by_variant = by_variant.agg(
        F.expr("count(*) AS times"),
        F.expr("min((exposed_at, exposure_id, variant)) AS first"),
    )
    all_users = by_variant.unionByName(
        users.select("user_id").distinct(), allowMissingColumns=True
    )
    status_sql = """
        CASE WHEN assigned_variant IS NULL THEN if(exposures > 0, 'leaked', 'not_enrolled')
             WHEN exposures = 0 THEN 'unexposed'
             WHEN wrong_exposures = 0 THEN 'matched'
             ELSE if(wrong_exposures = exposures, 'mismatched', 'mixed') END"""
    return (
        experiment.assign(all_users.where("user_id IS NOT NULL"))
        .groupBy("user_id", F.col("variant").alias("assigned_variant"))
        .agg(
            F.expr("zeroifnull(sum(times)) AS exposures"),
            F.expr(
                "zeroifnull(sum(if(shown <=> variant, 0, times))) AS wrong_exposures"
            ),
            F.expr("min(first).variant AS first_variant"),
            F.expr("min(first).exposed_at AS first_exposed_at"),
        )
        .selectExpr("*", f"{status_sql} AS status")
    )


def get_first_exposures(exposures: DataFrame, experiment: Experiment) -> DataFrame:
    """Return each user's ``variant`` and ``entered_at``, excluding users shown multiple variants."""
    is_known_variant = F.col("variant").isin(
        [variant.name for variant in experiment.variants]
    )
    by_user = (
        _filter_exposures(exposures, experiment)
        .where(is_known_variant)
        .groupBy("user_id")
    )
    by_user = by_user.agg(
        F.expr("min(variant) AS variant"),
        F.expr("max(variant) AS last"),
        F.expr("min(exposed_at) AS entered_at"),
    )
    return by_user.where("variant = last").drop("last")


def compute_daily_readout(
    first_exposures: DataFrame,
    events: DataFrame,
    experiment: Experiment,
    metrics: Sequence[Metric],
    date_range: tuple[date, date],
    confidence: float,
) -> DataFrame:
    """Compute each variant's cumulative lift and ``margin`` of error for each day in ``date_range``.

    The range is inclusive, and users are counted from their first exposure. To avoid a row per user
    per calendar day, each active day contributes its increment to the user's count and squared
    count, and those increments are accumulated across dates.
    """
    start_sql, end_sql = (f"DATE '{day}'" for day in date_range)
    post_exposure = join_dimension(events, first_exposures, ["user_id"], "inner").where(
        "event_ts >= entered_at"
    )
    user_days = post_exposure.withColumn(
        "user_id",
        F.expr("struct(user_id AS id, variant, CAST(event_ts AS date) AS day)"),
    )
    metric_names = [metric.name for metric in metrics]
    daily_values = compute_user_metrics(user_days, metrics).unpivot(
        "user_id", metric_names, "metric", "added"
    )
    running_total_sql = "sum(added) OVER (PARTITION BY id, metric ORDER BY day)"
    increments = daily_values.where("added > 0").select("user_id.*", "metric", "added")
    increments = increments.selectExpr(
        "variant",
        "metric",
        "day",
        "0L AS users",
        "added",
        f"added * (2 * {running_total_sql} - added) AS sq",
    )
    new_users = first_exposures.groupBy(
        "variant", F.expr("CAST(entered_at AS date) AS day")
    ).count()
    new_users = new_users.select(
        "variant", F.explode(F.lit(metric_names)), "day", "count", *[F.lit(0)] * 2
    )

    sums = [F.sum(name).alias(name) for name in ("users", "added", "sq")]
    daily = (
        increments.union(new_users)
        .where(f"day <= {end_sql}")
        .groupBy("variant", "metric", "day")
    )
    readout_dates = F.expr(f"explode(sequence(greatest(day, {start_sql}), {end_sql}))")
    totals = daily.agg(*sums).withColumn("readout_date", readout_dates)
    totals = totals.groupBy("readout_date", "variant", "metric").agg(*sums)
    variance_numerator_sql = (
        "double(CAST(users AS decimal(18)) * sq - CAST(added AS decimal(18)) * added)"
    )
    variance_of_mean_sql = (
        f"try_divide({variance_numerator_sql}, users - 1) / users / users"
    )
    stats = totals.selectExpr(
        "*", "added / users AS mean", f"{variance_of_mean_sql} AS noise"
    )

    is_control = F.col("variant") == experiment.control
    control_stats = F.max(F.when(is_control, F.expr("(users, mean, noise)")))
    is_guardrail = F.col("metric").isin(
        [metric.name for metric in metrics if metric.guardrail]
    )
    return (
        stats.withColumn(
            "control", control_stats.over(Window.partitionBy("readout_date", "metric"))
        )
        .where(~is_control)
        .selectExpr(
            "readout_date",
            "variant",
            "metric",
            "users",
            "zeroifnull(control.users) AS control_users",
            "mean - control.mean AS lift",
            f"{z_score(confidence)}D * sqrt(noise + control.noise) AS margin",
        )
        .withColumn(
            "blocks_launch", is_guardrail & F.expr("coalesce(lift < -margin, false)")
        )
    )


def _filter_exposures(exposures: DataFrame, experiment: Experiment) -> DataFrame:
    experiment_exposures = exposures.where(F.col("experiment") == experiment.name)
    return experiment_exposures.dropna(subset=["user_id", "variant"])
