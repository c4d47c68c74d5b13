WITH lines AS (
    SELECT DISTINCT *, nullif(regexp_extract(line, '"traceId":"(\w+)"', 1), '') AS trace_id FROM log_lines
), slow AS (
    SELECT trace_id, max(duration_ms) AS duration_ms FROM gateway_requests GROUP BY trace_id
)
SELECT application, host, ts, level, line, trace_id, duration_ms,
       try(if(json_type(line, '$.message') = 'VARCHAR', line ->> '$.message', NULL)) AS message
FROM lines JOIN slow USING (trace_id)
WHERE duration_ms > 150
