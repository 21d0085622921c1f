"""Actor dimension: yearly snapshots of each actor's latest films, and their SCD Type 2 history.

Unlike player seasons, which accumulate, each year's films overwrite the earlier ones to keep rows
small. Name and quality class are forward-filled from the latest non-null value. Credits without a
release year are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.labels import classify_by_thresholds
from martkit.operators.cumulative import CumulativeLatest
from martkit.operators.scd import Type2History
from martkit.session import run_concurrently
from martkit.sources.constraints import Constraints
from martkit.sources.raw import RawTables
from martkit.sources.tables import SnapshotTable
from martkit.sources.warehouse import Warehouse

# The mean rating that a year's films must exceed for each class.
QUALITY_CLASS_THRESHOLDS = {"star": 8, "good": 7, "average": 6}
LOWEST_CLASS = "bad"
UNRATED = "unknown"

ACTOR_CUMULATION = CumulativeLatest(
    ["actor_id"], "year", ["actor_name", "films", "quality_class"]
)
ACTOR_STATUS_SCD = Type2History(
    ["actor_id"],
    ["quality_class", "is_active"],
    "start_year",
    "end_year",
    untracked=["actor_name"],
)

_ALLOWED_VALUES = {"quality_class": [*QUALITY_CLASS_THRESHOLDS, LOWEST_CLASS, UNRATED]}


def actors_table(warehouse: Warehouse) -> SnapshotTable:
    schema = """
        actor_id string, actor_name string,
        films array<struct<film: string, votes: int, rating: double, filmid: string, year: int>>,
        quality_class string, is_active boolean, creation_year int"""
    constraints = Constraints(
        defaults={"quality_class": UNRATED},
        required=["actor_id", "creation_year"],
        allowed=_ALLOWED_VALUES,
    )
    return warehouse.snapshots("actors", schema, "creation_year", constraints)


def history_table(warehouse: Warehouse) -> SnapshotTable:
    schema = """
        actor_id string, actor_name string, quality_class string, is_active boolean,
        start_year int, end_year int, creation_year int"""
    required_cols = [
        "actor_id",
        "quality_class",
        "is_active",
        "start_year",
        "end_year",
        "creation_year",
    ]
    constraints = Constraints(required=required_cols, allowed=_ALLOWED_VALUES)
    return warehouse.snapshots("actors_history", schema, "creation_year", constraints)


def get_latest_year(raw: RawTables) -> int | None:
    """Return the latest film release year, or None if no credit has one."""
    return raw.read("actor_films").selectExpr("max(release_year)").first()[0]


def seed_actors(warehouse: Warehouse, year: int) -> None:
    """Write the initial snapshot for incremental loads, built from all credits through ``year``."""
    snapshot = _build_all_snapshots(warehouse.raw, year).where(
        f"creation_year = {year}"
    )
    actors_table(warehouse).write_snapshot(snapshot, year)


def load_actors(warehouse: Warehouse, year: int) -> None:
    """Incrementally load one year's snapshot from the previous snapshot and that year's credits."""
    actors = actors_table(warehouse)
    credits = warehouse.raw.read("actor_films").where(f"release_year = {year}")
    actors.write_snapshot(
        ACTOR_CUMULATION.step(
            actors.snapshot(year - 1), _aggregate_by_actor_year(credits)
        ),
        year,
    )


def rebuild_actors(warehouse: Warehouse, year: int) -> None:
    """Overwrite the actors table with the snapshots for all years through ``year``."""
    actors_table(warehouse).rebuild(_build_all_snapshots(warehouse.raw, year), year)


def rebuild_history(warehouse: Warehouse, year: int) -> None:
    """Backfill the SCD Type 2 history as of ``year`` from all credits through that year."""
    versions = ACTOR_STATUS_SCD.backfill(
        _build_all_snapshots(warehouse.raw, year), "creation_year"
    )
    history_table(warehouse).write_snapshot(versions, year)


def load_history(warehouse: Warehouse, year: int) -> None:
    """Incrementally update the SCD Type 2 history from its prior state and the year's snapshot."""
    history = history_table(warehouse)
    snapshot = actors_table(warehouse).snapshot(year)
    history.write_snapshot(
        ACTOR_STATUS_SCD.step(history.snapshot(year - 1), snapshot, year), year
    )


def actors_cumulate_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's latest films, quality class and active flag for every year since debut.

    Earlier years are backfilled, then the latest is loaded incrementally as in a yearly run.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    year = get_latest_year(warehouse.raw)
    if year is not None:
        rebuild_actors(warehouse, year - 1)
        load_actors(warehouse, year)
    null_safe_add_expr = "(total, votes) -> coalesce(total + votes, total, votes)"
    actors = actors_table(warehouse).read()
    return actors.selectExpr(
        "actor_id",
        "creation_year",
        "actor_name",
        "array_join(sort_array(films.filmid), ',') AS film_ids",
        f"aggregate(films.votes, CAST(NULL AS bigint), {null_safe_add_expr}) AS total_votes",
        "quality_class",
        "is_active",
    )


def actors_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD history of quality class and activity through the year before the latest."""
    warehouse = Warehouse.scratch(spark, data_dir)
    year = get_latest_year(warehouse.raw)
    if year is not None:
        rebuild_history(warehouse, year - 1)
    return history_table(warehouse).read()


def actors_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD history after merging the latest snapshot into the previous year's history."""
    warehouse = Warehouse.scratch(spark, data_dir)
    year = get_latest_year(warehouse.raw)
    if year is None:
        return history_table(warehouse).read()
    run_concurrently(
        spark,
        lambda: rebuild_history(warehouse, year - 1),
        lambda: seed_actors(warehouse, year),
    )
    load_history(warehouse, year)
    return history_table(warehouse).snapshot(year)


def _aggregate_by_actor_year(credits: DataFrame) -> DataFrame:
    """Aggregate credits by actor and year. ``quality_class`` is null if no film has a rating."""
    # Round to six decimals so floating-point summation order cannot push a mean across a threshold.
    actor_years = credits.groupBy(
        F.expr("actorid AS actor_id"), F.expr("release_year AS year")
    ).agg(
        F.expr("max(actor) AS actor_name"),
        F.expr(
            "collect_list((film, votes, rating, filmid, release_year AS year)) AS films"
        ),
        F.expr("round(avg(rating), 6) AS rating"),
    )
    rating = F.col("rating")
    quality_class = F.when(
        rating.isNotNull(),
        classify_by_thresholds(rating, QUALITY_CLASS_THRESHOLDS, LOWEST_CLASS),
    )
    return actor_years.withColumns(
        {"films": F.sort_array("films"), "quality_class": quality_class}
    )


def _build_all_snapshots(raw: RawTables, year: int) -> DataFrame:
    actor_years = _aggregate_by_actor_year(
        raw.read("actor_films").where(f"release_year <= {year}")
    )
    return ACTOR_CUMULATION.backfill(actor_years, year, "creation_year").fillna(
        {"quality_class": UNRATED}
    )
