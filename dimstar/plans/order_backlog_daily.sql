WITH ev AS (
  SELECT DISTINCT event_id, order_id, lower(trim(milestone)) AS milestone, event_at, recorded_at FROM order_events
), tm AS (
  SELECT order_id,
         min(event_at) FILTER (WHERE milestone = 'ordered') AS o, min(event_at) FILTER (WHERE milestone = 'paid') AS p,
         min(event_at) FILTER (WHERE milestone = 'shipped') AS s, min(event_at) FILTER (WHERE milestone = 'delivered') AS d,
         min(event_at) FILTER (WHERE milestone = 'cancelled') AS c
  FROM ev  GROUP BY order_id
), od AS (
  SELECT CAST(o AT TIME ZONE 'UTC' AS DATE) AS o, CAST(p AT TIME ZONE 'UTC' AS DATE) AS p, CAST(s AT TIME ZONE 'UTC' AS DATE) AS s, CAST(d AT TIME ZONE 'UTC' AS DATE) AS d, CAST(c AT TIME ZONE 'UTC' AS DATE) AS c FROM tm WHERE o IS NOT NULL
), cal AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
st AS (
  SELECT cal.day, CASE WHEN d <= cal.day THEN 'delivered' WHEN s <= cal.day THEN 'shipped' WHEN p <= cal.day THEN 'paid'
                       WHEN c <= cal.day THEN 'cancelled' ELSE 'ordered' END AS status
  FROM cal JOIN od ON od.o <= cal.day
)
SELECT cal.day AS as_of_date,
       CAST(count(st.status) FILTER (WHERE st.status = 'ordered') AS BIGINT) AS ordered,
       CAST(count(st.status) FILTER (WHERE st.status = 'paid') AS BIGINT) AS paid,
       CAST(count(st.status) FILTER (WHERE st.status = 'shipped') AS BIGINT) AS shipped,
       CAST(count(st.status) FILTER (WHERE st.status = 'delivered') AS BIGINT) AS delivered,
       CAST(count(st.status) FILTER (WHERE st.status = 'cancelled') AS BIGINT) AS cancelled
FROM cal LEFT JOIN st USING (day) GROUP BY cal.day
