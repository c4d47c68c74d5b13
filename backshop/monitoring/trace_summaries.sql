WITH lines AS (
    SELECT DISTINCT *, regexp_extract(line, '"traceId":"(\w+)"', 1) AS trace_id FROM log_lines
), paths AS (
    SELECT trace_id, string_agg(application, '>' ORDER BY entered_at, application) AS service_path
    FROM (SELECT trace_id, application, min(ts) AS entered_at FROM lines GROUP BY ALL)
    WHERE trace_id != ''
    GROUP BY trace_id
)
SELECT trace_id, count(*) AS line_count, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) FILTER (level = 'ERROR') AS error_lines, service_path,
       first(application ORDER BY ts, application) FILTER (level = 'ERROR') AS first_error_application
FROM lines JOIN paths USING (trace_id)
GROUP BY trace_id, service_path
