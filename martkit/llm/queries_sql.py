"""DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

NEAR_DUPLICATE_COMPONENTS = rf"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[start : start + 2], ' ') AS shingle
        FROM worded, unnest(generate_series(1, greatest(len(words) - 2, 1))) AS starts(start)
        WHERE len(words) > 0
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS size
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b USING (shingle)
        WHERE a.doc_id != b.doc_id AND 100 * least(a.size, b.size) >= 90 * greatest(a.size, b.size)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION
        SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
    )
    SELECT doc_id, size AS n_shingles, min(origin) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
    FROM sizes JOIN reached USING (doc_id) GROUP BY sizes.doc_id, size
"""
