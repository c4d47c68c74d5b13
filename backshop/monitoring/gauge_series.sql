WITH seen AS (
    SELECT *, ((epoch_us(ts) + 14999999) // 15000000 + unnest(range(20))) * 15 AS step_seconds
    FROM metric_samples
    WHERE NOT regexp_matches(metric, '_(count|sum|total|bucket)$')
)
SELECT metric, application, instance, labels, to_timestamp(step_seconds) AS step, max(ts) AS sampled_at,
       if(isfinite(arg_max(value, ts)), arg_max(value, ts), NULL) AS value
FROM seen
GROUP BY metric, application, instance, labels, step_seconds
