SELECT column_name,
       count(*) FILTER (cell = 'null') AS n_null,
       count(*) FILTER (cell IN ('""', '[]')) AS n_empty,
       count(*) FILTER (cell NOT IN ('null', '""', '[]')) AS n_filled
FROM (
    UNPIVOT (SELECT coalesce(to_json(COLUMNS(*))::VARCHAR, 'null') FROM ${movies_info})
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
GROUP BY column_name
