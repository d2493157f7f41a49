-- created_on written in three layouts; each parses back to the same US text.
SELECT req_id, layout, text, strftime(created_on, '%Y-%m-%d %I:%M:%S %p') AS normalized
FROM (
    SELECT req_id, created_on, 'spaced' AS layout, strftime(created_on, '%Y - %m - %d %I: %M: %S %p') AS text FROM requisitions WHERE created_on IS NOT NULL
    UNION ALL
    SELECT req_id, created_on, 'us', strftime(created_on, '%Y-%m-%d %I:%M:%S %p') FROM requisitions WHERE created_on IS NOT NULL
    UNION ALL
    SELECT req_id, created_on, 'iso', strftime(created_on, '%Y-%m-%d %H:%M:%S') FROM requisitions WHERE created_on IS NOT NULL
) x
