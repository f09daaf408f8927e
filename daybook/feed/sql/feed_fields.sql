-- Each top-level field of each message, with its JSON type and its text.
SELECT
    * EXCLUDE (field),
    field.key AS field_name,
    coalesce(json_type(field.value), 'NULL') AS kind,
    CASE WHEN kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN field.value ->> '$' END AS text
FROM (
    SELECT *, unnest(map_entries(body::JSON::MAP(VARCHAR, JSON))) AS field
    FROM feed_objects
    WHERE is_known_source
)
