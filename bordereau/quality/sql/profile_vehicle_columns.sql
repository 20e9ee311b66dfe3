WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicles) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
names AS (
    SELECT column_name,
           CASE WHEN column_name IN ('is_newly_added', 'is_deleted', 'is_non_owner') THEN '0|1'
                WHEN column_name = 'status' THEN 'Valid|Active|Invalid'
                WHEN column_name IN ('coll_deductible', 'otc_deductible') THEN 'NoCov|[0-9]+' END AS allowed
    FROM (DESCRIBE vehicles)
)
SELECT n.column_name, count(c.column_name) AS total_rows, count(c.column_name) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value,
       CASE WHEN allowed IS NOT NULL THEN count(*) FILTER (NOT regexp_full_match(value, allowed)) END AS invalid_rows
FROM names n LEFT JOIN cells c ON c.column_name = n.column_name
GROUP BY n.column_name, allowed
