"""Clickstream analysis of page transitions and journey durations within daily sessions.

A session is a signed-in user's distinct hits on one date. A hop is a transition from one hit to the
next, and a journey is from one hit to any strictly later one. Journey metrics only include hits
from known devices and use each user's shortest duration, so that all users are weighted equally.
Durations are in microseconds unless a job states otherwise.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numbers import MICROS_PER_SECOND, micros_of_day
from martkit.operators.sessions import (
    SESSION_KEYS,
    filter_to_common_pages,
    compute_page_transitions,
    compute_page_pairs,
    compute_session_gap_stats,
    compute_shortest_journeys,
)
from martkit.operators.statistics import compare_means, compute_ntile_buckets
from martkit.plans.weblog import filter_known_devices, user_hits
from martkit.sources.raw import RawTables
from martkit.sources.scratch import materialize

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page transition in each user's daily session, with its elapsed time."""
    transitions = compute_page_transitions(_read_page_hits(RawTables(spark, data_dir)))
    return transitions.withColumn("hop_number", F.expr("CAST(hop_number AS int)"))


def hop_percentiles_approx(
    spark: SparkSession, data_dir: str, more_than: int = 100
) -> DataFrame:
    """Return approximate p50, p90 and p99 durations for hops seen over ``more_than`` times."""
    percentiles_expr = f"percentile_approx(elapsed_micros, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    return (
        compute_page_transitions(_read_page_hits(RawTables(spark, data_dir)))
        .groupBy("from_url", "to_url")
        .agg(F.expr("count(*) AS num_hops"), F.expr(f"{percentiles_expr} AS micros"))
        .where(f"num_hops > {more_than}")
        .selectExpr(
            "* EXCEPT (micros)",
            "micros[0] AS p50_micros",
            "micros[1] AS p90_micros",
            "micros[2] AS p99_micros",
        )
    )


def bot_sessions(
    spark: SparkSession, data_dir: str, min_human_gap_micros: int = MICROS_PER_SECOND
) -> DataFrame:
    """Return each session's median gap between hits, flagging those below the threshold as bots."""
    gap_stats = compute_session_gap_stats(
        _read_session_hits(RawTables(spark, data_dir))
    )
    return gap_stats.selectExpr(
        "*", f"median_gap_micros < {min_human_gap_micros} AS is_bot"
    )


def session_page_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and the min and max elapsed time of each ordered page pair per session."""
    raw = RawTables(spark, data_dir)
    return compute_page_pairs(filter_known_devices(_read_page_hits(raw), raw))


def journey_stats(
    spark: SparkSession, data_dir: str, more_than: int = 100
) -> DataFrame:
    """Aggregate users' shortest journey durations for page pairs with over ``more_than`` users."""
    return (
        compute_shortest_journeys(
            _read_journey_hits(RawTables(spark, data_dir), more_than + 1)
        )
        .groupBy("from_url", "to_url")
        .agg(
            F.expr("count(*) AS num_users"),
            F.expr("min(micros) AS min_micros"),
            F.expr("max(micros) AS max_micros"),
            F.expr("avg(micros) AS avg_micros"),
        )
        .where(f"num_users > {more_than}")
    )


def journey_duration_deciles(
    spark: SparkSession, data_dir: str, more_than: int = 100
) -> DataFrame:
    """Bucket each common journey's users into duration deciles, from fastest to slowest.

    This shows the distribution, which the mean alone does not capture.
    """
    journeys = compute_shortest_journeys(
        _read_journey_hits(RawTables(spark, data_dir), more_than + 1)
    )
    deciles = compute_ntile_buckets(
        journeys, ["from_url", "to_url"], "micros", 10, more_than
    )
    return deciles.withColumnsRenamed(
        {
            "run": "decile",
            "size": "num_users",
            "least": "min_micros",
            "greatest": "max_micros",
        }
    )


def journey_before_after(
    spark: SparkSession,
    data_dir: str,
    change_day: date = date(2023, 1, 1),
    min_users: int = 30,
    confidence: float = 0.95,
) -> DataFrame:
    """Test whether each journey's mean duration in seconds changed after a site change."""
    is_after = F.expr(f"session_date >= DATE '{change_day}'")
    hits = _read_journey_hits(RawTables(spark, data_dir), min_users, is_after)
    journeys = compute_shortest_journeys(hits, is_after.alias("is_after"))
    seconds_expr = f"micros / {MICROS_PER_SECOND}"
    return (
        compare_means(
            journeys,
            ["from_url", "to_url"],
            "is_after",
            False,
            seconds_expr,
            confidence,
        )
        .where(f"least(users, control_users) >= {min_users}")
        .selectExpr(
            "from_url",
            "to_url",
            "control_users AS users_before",
            "users AS users_after",
            "control_mean AS mean_before",
            "mean AS mean_after",
            "ci_low",
            "ci_high",
            "significant",
        )
    )


def _read_session_hits(raw: RawTables) -> DataFrame:
    hits = user_hits(raw).withColumn("micros", micros_of_day(F.col("event_ts")))
    return hits.selectExpr(
        "user_id", "event_date AS session_date", "micros", "url", "device_id"
    )


def _read_page_hits(raw: RawTables) -> DataFrame:
    return _read_session_hits(raw).where("url IS NOT NULL")


def _read_journey_hits(
    raw: RawTables, min_users: int, period: Column | None = None
) -> DataFrame:
    """Read hits from known devices, keeping only pages with enough users for the report.

    A device shows one page at a time, so a session's simultaneous hits on one device are
    deduplicated to the smallest URL before low-traffic pages are filtered out.
    """
    hits = filter_known_devices(_read_page_hits(raw), raw)
    deduplicated = hits.groupBy(*SESSION_KEYS, "micros", "device_id").agg(
        F.expr("min(url) AS url")
    )
    return filter_to_common_pages(
        materialize(deduplicated.drop("device_id")), min_users, period
    )
