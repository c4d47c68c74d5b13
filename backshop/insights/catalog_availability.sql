WITH offers AS (
    SELECT coalesce(category, '') AS shelf, coalesce(price, 0)::DECIMAL(38, 2) AS cost,
           CASE WHEN price < 20 THEN 'LOW' WHEN price < 100 THEN 'MID' WHEN price >= 100 THEN 'HIGH'
                ELSE 'NONE' END AS band,
           greatest(coalesce(quantity::BIGINT - reserved, 0), 0) AS units,
           unnest(['CELL', 'CATEGORY', 'BAND', 'TOTAL']) AS level
    FROM products LEFT JOIN inventory_items USING (product_id)
    WHERE visible
)
SELECT level, if(level IN ('CELL', 'CATEGORY'), shelf, '*') AS category,
       if(level IN ('CELL', 'BAND'), band, '*') AS price_band,
       count(*) AS product_count, count(*) FILTER (units > 0) AS buyable,
       sum(units)::BIGINT AS available_units, sum(units * cost) AS stock_value
FROM offers
GROUP BY ALL
