"""DuckDB reference query for ``app_events``, computed as a single batch over all rows."""

EVENT_LOG_STREAM = """
    WITH parsed AS (
        SELECT *, CASE WHEN json_valid(metadata) THEN
                      CASE WHEN json_type(metadata) = 'OBJECT' THEN metadata END END AS bag
        FROM app_events
    )
    SELECT user_id, event_name, event_value, event_ts,
           len(list_distinct(json_keys(bag)))::INT AS metadata_keys, bag ->> 'price' AS price,
           bag ->> 'item_name' AS item_name
    FROM parsed
"""
