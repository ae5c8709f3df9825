WITH found AS (
    SELECT
        *,
        [n FOR n IN standard IF n NOT IN names AND (n, stage) <> ('created_account', 'score')]
            AS absent,
        [n FOR n IN list_distinct(names) IF n NOT IN standard] AS extra,
        [n FOR n IN list_distinct(names) IF len([m FOR m IN names IF m = n]) > 1] AS repeated
    FROM delivered_headers
)
SELECT
    file_id, feed, stage,
    coalesce(array_to_string(list_sort(absent), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
    coalesce(array_to_string(list_sort(repeated), ','), '') AS repeated_columns,
    stage = 'score' AND list_has_any(names, ['created_account', 'target']) AS leaks_response,
    len(absent) = 0 AND NOT leaks_response AS passed
FROM found
