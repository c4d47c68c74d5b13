WITH seen AS (
    SELECT *, ((epoch_us(ts) + 14999999) // 15000000 + unnest(range(20))) * 15 AS step_seconds
    FROM metric_samples
    WHERE regexp_matches(labels, '(^|,)area="heap"')
), readings AS (
    SELECT metric, application, instance, labels, step_seconds, arg_max(value, ts) AS bytes FROM seen GROUP BY ALL
)
SELECT application, instance, labels, to_timestamp(step_seconds) AS step,
       u.bytes AS used_bytes, m.bytes AS max_bytes, if(m.bytes > 0, u.bytes / m.bytes, NULL) AS ratio
FROM readings u JOIN readings m USING (application, instance, labels, step_seconds)
WHERE u.metric = 'jvm_memory_used_bytes' AND m.metric = 'jvm_memory_max_bytes'
  AND isfinite(u.bytes) AND isfinite(m.bytes)
