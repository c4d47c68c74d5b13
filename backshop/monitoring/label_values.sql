WITH series AS (
    SELECT metric, application, instance, labels, min(ts) AS first_ts, max(ts) AS last_ts
    FROM metric_samples
    GROUP BY ALL
), pairs AS (
    SELECT DISTINCT *,
           unnest(['application', 'instance'] || regexp_extract_all(labels, '([^,"]*)="([^"]*)"', 1)) AS label_name,
           unnest([application, instance] || regexp_extract_all(labels, '([^,"]*)="([^"]*)"', 2)) AS label_value
    FROM series
)
SELECT metric, label_name, label_value, count(*) AS series_count,
       min(first_ts) AS first_seen, max(last_ts) AS last_seen
FROM pairs
WHERE label_value != ''
GROUP BY ALL
