"""Identity stitching: match logged-out visitors to likely users by IP address and device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.numbers import MICROS_PER_SECOND, micros_of_day
from martkit.functions.parsing import parse_ip
from martkit.operators.joins import join_dimension
from martkit.operators.nearest import nearest_join
from martkit.plans.weblog import filter_by_event_date, filter_signed_in
from martkit.sources.raw import RawTables
from martkit.sources.scratch import materialize_if_large

MACHINE_KEYS = ["ip", "device_id"]


def guest_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each guest hit to the user seen nearest in time on the same IP address and device.

    ``candidate_users`` counts the distinct users seen on that IP and device, so matches on shared
    machines can be treated as low confidence. Hits with an invalid IP or no device id are returned
    unmatched.
    """
    midnight_micros = (
        F.unix_date("event_date").cast("bigint") * 86_400 * MICROS_PER_SECOND
    )
    hits = filter_by_event_date(RawTables(spark, data_dir).read("web_events"))
    hits = hits.withColumn("micros", midnight_micros + micros_of_day(F.col("event_ts")))
    guest_hits = (
        hits.where("user_id IS NULL")
        .select(*MACHINE_KEYS, "event_ts", "micros")
        .distinct()
    )
    guest_hits = materialize_if_large(guest_hits)
    has_valid_keys = parse_ip(F.col("ip")).isNotNull() & F.col("device_id").isNotNull()
    matchable_hits = guest_hits.where(has_valid_keys)

    signed_in_hits = filter_signed_in(hits).select(*MACHINE_KEYS, "micros", "user_id")
    signed_in_hits = join_dimension(
        signed_in_hits,
        matchable_hits.select(MACHINE_KEYS).distinct(),
        MACHINE_KEYS,
        "left_semi",
    )
    signed_in_hits = materialize_if_large(signed_in_hits)
    user_counts = signed_in_hits.groupBy(MACHINE_KEYS).agg(
        F.expr("count(DISTINCT user_id) AS users")
    )
    matched = materialize_if_large(
        nearest_join(matchable_hits, signed_in_hits, MACHINE_KEYS, "micros", "user_id")
    )
    return (
        join_dimension(matched, user_counts, MACHINE_KEYS)
        .unionByName(guest_hits.where(~has_valid_keys), allowMissingColumns=True)
        .selectExpr(
            *MACHINE_KEYS,
            "event_ts AS event_timestamp",
            "user_id AS matched_user_id",
            "gap AS gap_micros",
            "zeroifnull(users) AS candidate_users",
        )
    )
