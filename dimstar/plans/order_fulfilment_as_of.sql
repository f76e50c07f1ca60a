WITH ev AS (
  SELECT DISTINCT event_id, order_id, lower(trim(milestone)) AS milestone, event_at, recorded_at FROM order_events
), tm AS (
  SELECT order_id,
         min(event_at) FILTER (WHERE milestone = 'ordered') AS o, min(event_at) FILTER (WHERE milestone = 'paid') AS p,
         min(event_at) FILTER (WHERE milestone = 'shipped') AS s, min(event_at) FILTER (WHERE milestone = 'delivered') AS d,
         min(event_at) FILTER (WHERE milestone = 'cancelled') AS c
  FROM ev WHERE recorded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY order_id
), snap AS (
  SELECT tm.order_id, h.customer_id, CAST(strftime(CAST(o AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_ordered_key, CAST(strftime(CAST(p AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_paid_key,
         CAST(strftime(CAST(s AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_shipped_key, CAST(strftime(CAST(d AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_delivered_key,
         CAST(date_diff('day', CAST(o AT TIME ZONE 'UTC' AS DATE), CAST(p AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_to_payment,
         CAST(date_diff('day', CAST(o AT TIME ZONE 'UTC' AS DATE), CAST(s AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_to_ship,
         CAST(date_diff('day', CAST(o AT TIME ZONE 'UTC' AS DATE), CAST(d AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_to_deliver,
         CASE WHEN d IS NOT NULL THEN 'delivered' WHEN s IS NOT NULL THEN 'shipped' WHEN p IS NOT NULL THEN 'paid'
              WHEN c IS NOT NULL THEN 'cancelled' ELSE 'ordered' END AS order_status
  FROM tm LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM order_headers) h USING (order_id)
  WHERE o IS NOT NULL
)
SELECT * FROM snap
