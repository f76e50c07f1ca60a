WITH l AS (
  SELECT order_id, line_no, CAST(quantity * CAST(unit_price AS DECIMAL(10,2)) AS DECIMAL(18,2)) AS weight
  FROM (SELECT DISTINCT * FROM order_lines)
), h AS (SELECT DISTINCT order_id, CAST(CAST(freight_amount AS DECIMAL(10,2)) * 100 AS BIGINT) AS f FROM order_headers),
c AS (
  SELECT l.*, h.f, CAST(weight * 100 AS BIGINT) AS w,
         CAST(sum(weight) OVER (PARTITION BY l.order_id ORDER BY line_no) * 100 AS BIGINT) AS ci,
         CAST(sum(weight) OVER (PARTITION BY l.order_id) * 100 AS BIGINT) AS t,
         row_number() OVER (PARTITION BY l.order_id ORDER BY line_no) AS rn
  FROM l JOIN h USING (order_id)
), r AS (
  -- round(p / t) half away from zero in whole cents
  SELECT *, sign(f * ci) * ((2 * abs(f * ci) + t) // (2 * t)) AS now_c,
            sign(f * (ci - w)) * ((2 * abs(f * (ci - w)) + t) // (2 * t)) AS before_c
  FROM c
)
SELECT order_id, line_no, weight,
       CAST(CASE WHEN t <= 0 THEN (CASE WHEN rn = 1 THEN f ELSE 0 END) ELSE now_c - before_c END / 100.0 AS DECIMAL(18,2))
         AS allocated_freight
FROM r
