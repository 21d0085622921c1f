"""Online matches and their results, stored as bucketed tables so they join without a shuffle.

Bucketing costs one shuffle at load time and avoids one in every later join on ``match_id``.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numbers import safe_divide
from martkit.operators.dedup import top_n_per_key
from martkit.operators.joins import join_dimension
from martkit.operators.layout import storage_profile
from martkit.session import run_concurrently
from martkit.sources.catalog import BucketSpec, CatalogTable
from martkit.sources.csv import read_csv_typed
from martkit.sources.raw import RAW_COLUMNS, RawTables
from martkit.sources.warehouse import Warehouse

# A bucketed join runs one task per bucket, so increase this as the tables grow.
BUCKET_COUNT = 16

_SOURCE_TABLES = ("arena_matches", "match_details")


def matches_table(warehouse: Warehouse, buckets: int = BUCKET_COUNT) -> CatalogTable:
    schema = f"{RAW_COLUMNS['arena_matches']}, completion_day date"
    bucket_spec = BucketSpec(buckets, "match_id")
    return warehouse.catalog_table(
        "matches_bucketed", schema, "completion_day", bucket_spec
    )


def details_table(warehouse: Warehouse, buckets: int = BUCKET_COUNT) -> CatalogTable:
    schema = RAW_COLUMNS["match_details"]
    bucket_spec = BucketSpec(buckets, "match_id")
    return warehouse.catalog_table(
        "match_details_bucketed", schema, buckets=bucket_spec
    )


def load_matches(
    warehouse: Warehouse, landing_dir: str | None = None, buckets: int = BUCKET_COUNT
) -> None:
    """Drop, recreate and load both bucketed tables from the raw tables or a CSV directory."""

    def read_source(name: str) -> DataFrame:
        if landing_dir is None:
            return warehouse.raw.read(name)
        return read_csv_typed(
            warehouse.spark, f"{landing_dir}/{name}", RAW_COLUMNS[name]
        )

    def load_table(table: CatalogTable, source: str, *derived_exprs: str) -> None:
        table.recreate(read_source(source).selectExpr("*", *derived_exprs))

    partition_expr = "date(completion_date) AS completion_day"
    run_concurrently(
        warehouse.spark,
        partial(
            load_table,
            matches_table(warehouse, buckets),
            "arena_matches",
            partition_expr,
        ),
        partial(load_table, details_table(warehouse, buckets), "match_details"),
    )


def read_results_for_day(
    warehouse: Warehouse, day: date, buckets: int = BUCKET_COUNT
) -> DataFrame:
    """Join one day's stored matches to their results using a bucketed sort-merge join."""
    matches = (
        matches_table(warehouse, buckets).read().where(F.col("completion_day") == day)
    )
    results = (
        details_table(warehouse, buckets).read().join(matches.hint("merge"), "match_id")
    )
    return results.drop("completion_day")


def matches_bucketed_load(
    spark: SparkSession, data_dir: str, buckets: int = BUCKET_COUNT
) -> DataFrame:
    """Load both tables from CSV and return row, match, file and byte counts per partition."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_matches(warehouse, warehouse.export_csv(*_SOURCE_TABLES), buckets)
    profile = partial(storage_profile, distinct=["match_id"], into="match_count")
    matches = profile(matches_table(warehouse, buckets).read(), by=["completion_day"])
    details = profile(details_table(warehouse, buckets).read())
    return matches.selectExpr("'matches_bucketed' AS table_name", "*").union(
        details.selectExpr("'match_details_bucketed'", "NULL", "*")
    )


def matches_bucketed_join(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2016, 1, 1),
    buckets: int = BUCKET_COUNT,
) -> DataFrame:
    """Return every player's results for one day's matches, joined from the bucketed tables."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_matches(warehouse, buckets=buckets)
    return read_results_for_day(warehouse, day, buckets)


def match_top_players(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the top players in each playlist, ranked by total kills across its matches.

    Exact duplicate rows are dropped and ties are broken by ascending gamertag. The kill ratio
    treats zero deaths as one.
    """
    raw = RawTables(spark, data_dir)
    results = raw.read("match_details").where("player_gamertag IS NOT NULL")
    playlists = raw.read("arena_matches").select("match_id", "playlist_id")
    totals = (
        join_dimension(results, playlists, ["match_id"], "inner")
        .distinct()
        .groupBy("playlist_id", "player_gamertag")
        .agg(
            F.expr("count(DISTINCT match_id) AS match_count"),
            F.expr("coalesce(sum(player_total_kills), 0) AS kills"),
            F.expr("coalesce(sum(player_total_deaths), 0) AS deaths"),
        )
    )
    return (
        top_n_per_key(
            totals, ["playlist_id"], ["kills DESC", "player_gamertag"], top_n, "place"
        )
        .selectExpr(
            "playlist_id", "place", "player_gamertag", "match_count", "kills", "deaths"
        )
        .withColumn("kill_ratio", safe_divide(F.col("kills"), F.col("deaths")))
    )
