"""DuckDB reference queries for the ``tasks`` plans."""

_CHANGE_LOG_CTE = """
    log AS (
        SELECT *, op = 'create' AND title IS NOT NULL AS creates, creates OR op = 'delete' AS resets
        FROM (SELECT DISTINCT * FROM task_changes)
    )"""

TASKS_APPLY_CHANGES = f"""
    WITH {_CHANGE_LOG_CTE},
    last_resets AS (
        SELECT DISTINCT ON (task_id) * FROM log WHERE resets ORDER BY change_id DESC
    )
    SELECT c.task_id, coalesce(arg_max(u.title, u.change_id), c.title) AS title,
           coalesce(arg_max(u.description, u.change_id), c.description, '') AS description,
           coalesce(arg_max(u.done, u.change_id), false) AS done,
           coalesce(max(u.change_id), c.change_id) AS last_change_id
    FROM last_resets c
    LEFT JOIN log u ON u.task_id = c.task_id AND u.op = 'update' AND u.change_id > c.change_id
    WHERE c.creates GROUP BY c.task_id, c.change_id, c.title, c.description
"""

TASK_REJECTS = f"""
    WITH {_CHANGE_LOG_CTE},
    judged AS (
        SELECT change_id, task_id, op, creates,
               arg_max(creates, change_id) FILTER (resets)
                   OVER (PARTITION BY task_id ORDER BY change_id) AS is_live
        FROM log
    )
    SELECT change_id, task_id, op,
           CASE op WHEN 'create' THEN if(creates, NULL, 'missing_title')
                   WHEN 'update' THEN if(is_live, NULL, 'not_found')
                   WHEN 'delete' THEN NULL ELSE 'unknown_op' END AS reason
    FROM judged WHERE reason IS NOT NULL
"""
