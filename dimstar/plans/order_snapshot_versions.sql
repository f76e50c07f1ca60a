WITH ev AS (
  SELECT DISTINCT event_id, order_id, lower(trim(milestone)) AS milestone, event_at,
         CAST(year(recorded_at AT TIME ZONE 'UTC') * 100 + month(recorded_at AT TIME ZONE 'UTC') AS INTEGER) AS recorded_month
  FROM order_events
), loads AS (
  SELECT DISTINCT recorded_month AS load_month FROM ev
), tm AS (
  SELECT order_id, load_month,
         min(event_at) FILTER (WHERE milestone = 'ordered') AS o, min(event_at) FILTER (WHERE milestone = 'paid') AS p,
         min(event_at) FILTER (WHERE milestone = 'shipped') AS s, min(event_at) FILTER (WHERE milestone = 'delivered') AS d,
         min(event_at) FILTER (WHERE milestone = 'cancelled') AS c
  FROM ev JOIN loads ON recorded_month <= load_month GROUP BY order_id, load_month
), snap AS (
  SELECT tm.order_id, load_month, h.customer_id, CAST(strftime(CAST(o AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_ordered_key, CAST(strftime(CAST(p AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_paid_key,
         CAST(strftime(CAST(s AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_shipped_key, CAST(strftime(CAST(d AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_delivered_key,
         CAST(date_diff('day', CAST(o AT TIME ZONE 'UTC' AS DATE), CAST(p AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_to_payment,
         CAST(date_diff('day', CAST(o AT TIME ZONE 'UTC' AS DATE), CAST(s AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_to_ship,
         CAST(date_diff('day', CAST(o AT TIME ZONE 'UTC' AS DATE), CAST(d AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_to_deliver,
         CASE WHEN d IS NOT NULL THEN 'delivered' WHEN s IS NOT NULL THEN 'shipped' WHEN p IS NOT NULL THEN 'paid'
              WHEN c IS NOT NULL THEN 'cancelled' ELSE 'ordered' END AS order_status
  FROM tm LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM order_headers) h USING (order_id)
  WHERE o IS NOT NULL
), changes AS (
  SELECT order_id, load_month, row_number() OVER o AS n, lag(order_status) OVER o AS status_before, order_status AS status_after,
         list_filter([
           CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER o THEN 'customer_id' END,
           CASE WHEN date_delivered_key IS DISTINCT FROM lag(date_delivered_key) OVER o THEN 'date_delivered_key' END,
           CASE WHEN date_ordered_key IS DISTINCT FROM lag(date_ordered_key) OVER o THEN 'date_ordered_key' END,
           CASE WHEN date_paid_key IS DISTINCT FROM lag(date_paid_key) OVER o THEN 'date_paid_key' END,
           CASE WHEN date_shipped_key IS DISTINCT FROM lag(date_shipped_key) OVER o THEN 'date_shipped_key' END,
           CASE WHEN days_to_deliver IS DISTINCT FROM lag(days_to_deliver) OVER o THEN 'days_to_deliver' END,
           CASE WHEN days_to_payment IS DISTINCT FROM lag(days_to_payment) OVER o THEN 'days_to_payment' END,
           CASE WHEN days_to_ship IS DISTINCT FROM lag(days_to_ship) OVER o THEN 'days_to_ship' END,
           CASE WHEN order_status IS DISTINCT FROM lag(order_status) OVER o THEN 'order_status' END
         ], lambda c: c IS NOT NULL) AS differing
  FROM snap WINDOW o AS (PARTITION BY order_id ORDER BY load_month)
)
SELECT order_id, load_month, status_before, status_after, CASE WHEN n = 1 THEN [] ELSE differing END AS changed_columns
FROM changes WHERE n = 1 OR len(differing) > 0
