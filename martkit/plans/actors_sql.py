"""DuckDB reference queries for ``actors``."""

_LATEST_YEAR = "(SELECT max(release_year) FROM actor_films)"

_SNAPSHOTS_CTE = f"""
    yearly AS (
        SELECT actorid AS actor_id, release_year, max(actor) AS name,
               string_agg(filmid, ',' ORDER BY filmid) AS ids, sum(votes)::BIGINT AS votes,
               round(avg(rating), 6) AS mean,
               CASE WHEN mean > 8 THEN 'star' WHEN mean > 7 THEN 'good' WHEN mean > 6 THEN 'average'
                    WHEN mean <= 6 THEN 'bad' END AS class
        FROM actor_films WHERE release_year IS NOT NULL GROUP BY actorid, release_year
    ),
    snapshots AS (
        SELECT actor_id, year::INT AS creation_year,
               last(name ORDER BY release_year) FILTER (name IS NOT NULL) AS actor_name,
               last(ids ORDER BY release_year) AS film_ids,
               last(votes ORDER BY release_year) AS total_votes,
               coalesce(last(class ORDER BY release_year) FILTER (class IS NOT NULL), 'unknown')
                   AS quality_class,
               max(release_year) = year AS is_active
        FROM (SELECT *, unnest(generate_series(release_year, {_LATEST_YEAR})) AS year FROM yearly)
        GROUP BY actor_id, year
    )"""


def _spans(as_of_year: str) -> str:
    return f"""
    WITH {_SNAPSHOTS_CTE},
    changes AS (
        SELECT *, lag((quality_class, is_active))
                      OVER (PARTITION BY actor_id ORDER BY creation_year)
                  IS DISTINCT FROM (quality_class, is_active) AS changed
        FROM snapshots WHERE creation_year <= {as_of_year}
    ),
    runs AS (
        SELECT *, count_if(changed) OVER (PARTITION BY actor_id ORDER BY creation_year) AS run
        FROM changes
    )
    SELECT actor_id, last(actor_name ORDER BY creation_year) AS actor_name, quality_class,
           is_active, min(creation_year) AS start_year, max(creation_year) AS end_year,
           {as_of_year} AS creation_year
    FROM runs GROUP BY actor_id, quality_class, is_active, run"""


ACTORS_CUMULATE_YEARLY = f"WITH {_SNAPSHOTS_CTE} SELECT * FROM snapshots"

ACTORS_SCD_BACKFILL = _spans(f"{_LATEST_YEAR} - 1")

ACTORS_SCD_INCREMENTAL = _spans(_LATEST_YEAR)
