"""Page navigation analysis within sessions, where a session is one user's hits on one date.

Hits have the non-null columns ``user_id``, ``session_date``, ``url`` and ``micros`` (time of day
in microseconds). Very long sessions are split into slices to limit skew and are never truncated.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join_dimension
from martkit.operators.ordered import (
    SLICE_COLUMN,
    split_skewed_groups,
    get_slice_keys,
    get_max_slice_rows,
    with_preceding_aggregates,
)
from martkit.sizing import get_shuffle_partitions
from martkit.sources.scratch import materialize, materialize_if_large

SESSION_KEYS = ("user_id", "session_date")

# Approximate number of arrival rows a task may generate for one session, per row it would sort.
_ARRIVALS_PER_ROW = 5


def compute_page_transitions(hits: DataFrame) -> DataFrame:
    """Return the transitions between consecutive deduplicated hits, breaking time ties by URL."""
    ordered_hits = with_preceding_aggregates(
        hits.selectExpr(*SESSION_KEYS, "micros", "url").distinct(),
        SESSION_KEYS,
        ["micros", "url"],
        sums={"hop_number": F.lit(1)},
        latest={"from_url": F.col("url"), "from_micros": F.col("micros")},
    )
    return ordered_hits.where("hop_number > 0").selectExpr(
        *SESSION_KEYS,
        "hop_number",
        "from_url",
        "url AS to_url",
        "micros - from_micros AS elapsed_micros",
    )


def compute_session_gap_stats(hits: DataFrame) -> DataFrame:
    """Return the count and exact median of the gaps between each session's distinct hit times.

    The median aggregate buffers a count per distinct gap. Its size is bounded: gaps sum to less
    than a day, so even the longest session has fewer than 420,000 distinct values.
    """
    hit_times = hits.selectExpr(*SESSION_KEYS, "micros").distinct()
    return (
        with_preceding_aggregates(
            hit_times, SESSION_KEYS, ["micros"], latest={"earlier": F.col("micros")}
        )
        .where("earlier IS NOT NULL")
        .groupBy(*SESSION_KEYS)
        .agg(
            F.expr("count(*) AS num_gaps"),
            F.expr("median(micros - earlier) AS median_gap_micros"),
        )
    )


def compute_page_pairs(hits: DataFrame) -> DataFrame:
    """Count strictly ordered hit pairs per session and URL pair, with min and max elapsed time."""
    return (
        compute_page_arrivals(
            materialize_if_large(
                hits.selectExpr(*SESSION_KEYS, "micros", "url").distinct()
            )
        )
        .groupBy(*SESSION_KEYS, "from_url", "to_url")
        .agg(
            F.expr("sum(earlier_hits) AS num_pairs"),
            F.expr("min(since_latest) AS min_micros"),
            F.expr("max(since_first) AS max_micros"),
        )
    )


def filter_to_common_pages(
    hits: DataFrame, min_users: int, period_condition: Column | None = None
) -> DataFrame:
    """Keep hits on URLs with at least ``min_users`` users.

    If ``period_condition`` is given, the threshold must be met both where it is true and where it
    is false. A journey cannot have more users than either of its URLs, so this pre-filter is
    lossless for a report with the same threshold, and avoids pairing pages only a crawler visits.
    """
    conditions = (
        [F.lit(True)]
        if period_condition is None
        else [period_condition, ~period_condition]
    )
    seen_flags = [
        F.bool_or(condition).alias(f"seen_{index}")
        for index, condition in enumerate(conditions)
    ]
    visitors = hits.groupBy("url", "user_id").agg(*seen_flags)
    user_count = F.array_min(
        F.array([F.count_if(name) for name in visitors.columns[2:]])
    )
    common_urls = (
        visitors.groupBy("url")
        .agg(user_count.alias("users"))
        .where(f"users >= {min_users}")
    )
    return join_dimension(
        hits, materialize_if_large(common_urls.select("url")), ["url"], "left_semi"
    )


def compute_shortest_journeys(hits: DataFrame, *group_cols: Column) -> DataFrame:
    """Return each user's minimum in-session time from one URL to another, as ``micros``.

    ``group_cols`` are additional aliased grouping expressions derived from ``session_date``.
    """
    grouped = compute_page_arrivals(hits).groupBy(
        "user_id", "from_url", "to_url", *group_cols
    )
    return grouped.agg(F.expr("min(since_latest) AS micros"))


def compute_page_arrivals(hits: DataFrame) -> DataFrame:
    """Return one row per hit (``to_url``) and URL visited strictly before it (``from_url``).

    Each row has the number of ``earlier_hits`` on that URL and the microseconds since the first
    (``since_first``) and latest (``since_latest``) of them. This supports pairwise metrics without
    enumerating all hit pairs: each hit carries running aggregates for its URL and is paired with
    later hits only until that URL is visited again.
    """
    hits = split_skewed_groups(
        hits.selectExpr(*SESSION_KEYS, "micros", "url"), SESSION_KEYS, "micros"
    )
    keys = get_slice_keys(hits, SESSION_KEYS)
    visits = hits.selectExpr(
        *keys, "url", "micros", "micros AS first", "1L AS hits", "true AS own"
    )
    if SLICE_COLUMN in keys:
        visits = visits.unionByName(_summarize_prior_slices(hits))
    visits, keys = _shard_skewed_groups(visits, keys)
    shard_filter = (
        "pmod(xxhash64(source.url), _shards) = _shard" if "_shard" in keys else "true"
    )

    session_window = f"PARTITION BY {', '.join(keys)} ORDER BY micros"
    url_window = f"PARTITION BY {', '.join(keys)}, url ORDER BY micros"
    # In the sorted session array, `start` is the index of the first strictly later visit, and
    # `stop` is the index at which the next visit to the same URL supersedes this one.
    sessions = (
        visits.selectExpr(
            "*", f"CAST(count(*) OVER ({session_window}) AS int) AS start"
        )
        .selectExpr(
            "* EXCEPT (first, hits)",
            f"min(first) OVER ({url_window}) AS first",
            f"sum(hits) OVER ({url_window}) AS hits",
            f"lead(start) OVER ({url_window}) AS stop",
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                "sort_array(collect_list((micros, url, own, first, hits, start, stop))) AS v"
            )
        )
    )
    targets_expr = (
        "slice(v, source.start + 1, coalesce(source.stop, size(v)) - source.start)"
    )
    return (
        sessions.selectExpr(*keys, "v", "explode(v) AS source")
        .where(shard_filter)
        .selectExpr(*SESSION_KEYS, "source", f"explode({targets_expr}) AS target")
        .where("target.own")
        .selectExpr(
            *SESSION_KEYS,
            "source.url AS from_url",
            "target.url AS to_url",
            "source.hits AS earlier_hits",
            "target.micros - source.first AS since_first",
            "target.micros - source.micros AS since_latest",
        )
    )


def _shard_skewed_groups(
    visits: DataFrame, keys: list[str]
) -> tuple[DataFrame, list[str]]:
    """Replicate groups with too many arrivals for one task across shards that split their URLs.

    A group produces at most visits * distinct URLs arrivals, so URLs are counted only for groups
    whose squared visit count exceeds the limit. The returned keys include any shard columns.
    """
    max_arrivals_per_task = _ARRIVALS_PER_ROW * get_max_slice_rows(visits)
    hashed_visits = visits.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _group")
    candidate_groups = (
        hashed_visits.groupBy("_group")
        .count()
        .where(f"count > {math.isqrt(max_arrivals_per_task)}")
    )
    candidate_groups = materialize_if_large(candidate_groups.select("_group"))
    if candidate_groups.isEmpty():
        return visits, keys
    num_shards = F.expr(
        f"least(ceil(sum(count) * count(*) / {max_arrivals_per_task}), count(*)) AS _shards"
    )
    url_counts = (
        join_dimension(hashed_visits, candidate_groups, ["_group"], "left_semi")
        .groupBy("_group", "url")
        .count()
    )
    skewed_groups = materialize(
        url_counts.groupBy("_group").agg(num_shards).where("_shards > 1")
    )
    if skewed_groups.isEmpty():
        return visits, keys
    sharded = join_dimension(hashed_visits, skewed_groups, ["_group"]).fillna(
        {"_shards": 1}
    )
    sharded = sharded.selectExpr("*", "explode(sequence(0L, _shards - 1)) AS _shard")
    # Assign shards to partitions round-robin. Spark would otherwise coalesce them, because they
    # look small until the pairs are exploded.
    num_partitions = get_shuffle_partitions(visits)
    sharded = sharded.selectExpr(
        "*",
        f"int((pmod(_group, {num_partitions}) + _shard) % {num_partitions}) AS _task",
    )
    return sharded.repartitionById(num_partitions, "_task"), [
        *keys,
        "_shards",
        "_shard",
        "_task",
    ]


def _summarize_prior_slices(hits: DataFrame) -> DataFrame:
    """For each slice of a long session, return one row per URL aggregating all earlier slices."""
    session_keys_sql = ", ".join(SESSION_KEYS)
    slice_stats = materialize(
        hits.where(f"{SLICE_COLUMN} IS NOT NULL")
        .groupBy(*SESSION_KEYS, SLICE_COLUMN, "url")
        .agg(
            F.expr("min(micros) AS first"),
            F.expr("max(micros) AS micros"),
            F.expr("count(*) AS hits"),
        )
    )
    slices = (
        slice_stats.select(*SESSION_KEYS, SLICE_COLUMN)
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {session_keys_sql} ORDER BY {SLICE_COLUMN}) AS number",
            f"CAST(count(*) OVER (PARTITION BY {session_keys_sql}) AS int) AS slices",
        )
    )
    url_window = f"PARTITION BY {session_keys_sql}, url ORDER BY number"
    cumulative_stats = slice_stats.join(
        slices, [*SESSION_KEYS, SLICE_COLUMN]
    ).selectExpr(
        *SESSION_KEYS,
        "url",
        "micros",
        f"min(first) OVER ({url_window}) AS first",
        f"sum(hits) OVER ({url_window}) AS hits",
        "number + 1 AS valid_from",
        f"coalesce(lead(number) OVER ({url_window}), slices) AS valid_through",
    )
    return (
        cumulative_stats.where("valid_from <= valid_through")
        .selectExpr("*", "explode(sequence(valid_from, valid_through)) AS number")
        .join(slices, [*SESSION_KEYS, "number"])
        .selectExpr(
            *SESSION_KEYS,
            SLICE_COLUMN,
            "url",
            "micros",
            "first",
            "hits",
            "false AS own",
        )
    )
