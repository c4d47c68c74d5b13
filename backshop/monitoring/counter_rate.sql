WITH samples AS (
    SELECT DISTINCT *, unnest([60, 300]) AS range_seconds
    FROM metric_samples
    WHERE regexp_matches(metric, '_(count|sum|total)$') AND isfinite(value)
), seen AS (
    SELECT *, ((epoch_us(ts) + 14999999) // 15000000 + unnest(range(range_seconds // 15))) * 15 AS step_seconds
    FROM samples
), paired AS (
    SELECT *, lag(value) OVER (
        PARTITION BY metric, application, instance, labels, range_seconds, step_seconds ORDER BY ts) AS previous
    FROM seen
)
SELECT metric, application, instance, labels, range_seconds, to_timestamp(step_seconds) AS step,
       count(*) AS samples, count(*) FILTER (value < previous) AS resets,
       sum(if(value < previous, value, value - previous)) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
FROM paired
GROUP BY metric, application, instance, labels, range_seconds, step_seconds
HAVING count(*) >= 2
