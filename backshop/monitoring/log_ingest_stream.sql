WITH lines AS (
    SELECT DISTINCT *, nullif(regexp_extract(line, '"traceId":"(\w+)"', 1), '') AS trace_id,
           try(json_type(line)) = 'OBJECT' AS is_object
    FROM log_lines
)
SELECT application, level, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS line_count,
       count(*) FILTER (is_object) AS parsed, count(trace_id) AS traced, count(DISTINCT trace_id) AS traces
FROM lines
GROUP BY ALL
