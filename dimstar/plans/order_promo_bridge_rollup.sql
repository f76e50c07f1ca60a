WITH h AS (
  SELECT order_id, list_distinct(list_filter(list_transform(promo_codes, lambda c: upper(trim(c))), lambda c: c IS NOT NULL)) AS codes
  FROM (SELECT DISTINCT * FROM order_headers)
), v AS (
  SELECT order_id, sum(CAST(quantity * CAST(unit_price AS DECIMAL(10,2)) AS DECIMAL(18,2))) AS val
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
), b AS (
  SELECT h.order_id, unnest(h.codes) AS promo_code, 1.0 / len(h.codes) AS w FROM h WHERE len(h.codes) > 0
)
SELECT promo_code, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(coalesce(v.val, 0)) AS DECIMAL(18,2)) AS impact_revenue,
       sum(CAST(coalesce(v.val, 0) AS DOUBLE) * w) AS weighted_revenue
FROM b LEFT JOIN v USING (order_id) GROUP BY promo_code
