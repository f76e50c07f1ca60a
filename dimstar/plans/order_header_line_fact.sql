SELECT l.order_id, l.line_no, h.customer_id, h.store_code, h.channel, h.ordered_at,
       CAST(strftime(CAST(h.ordered_at AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS order_date_key, h.currency, upper(trim(l.product_code)) AS product_code, l.quantity,
       CAST(l.quantity * CAST(l.unit_price AS DECIMAL(10,2)) AS DECIMAL(18,2)) AS extended_amount
FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM order_headers) h USING (order_id)
