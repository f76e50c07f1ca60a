WITH l AS (SELECT DISTINCT * FROM pos_lines), r AS (
  SELECT line_id, 'product_missing' AS rule, source_file, loaded_at FROM l WHERE product_code IS NULL OR trim(product_code) = ''
  UNION ALL SELECT line_id, 'product_unknown', source_file, loaded_at FROM l
    WHERE upper(trim(product_code)) <> '' AND upper(trim(product_code)) NOT IN (SELECT upper(trim(product_code)) FROM products WHERE product_code IS NOT NULL)
  UNION ALL SELECT line_id, 'store_unknown', source_file, loaded_at FROM l
    WHERE store_code IS NULL OR upper(trim(store_code)) NOT IN (SELECT upper(trim(store_code)) FROM stores WHERE store_code IS NOT NULL)
  UNION ALL SELECT line_id, 'quantity_missing', source_file, loaded_at FROM l WHERE quantity IS NULL
  UNION ALL SELECT line_id, 'currency_missing', source_file, loaded_at FROM l WHERE currency IS NULL
  UNION ALL SELECT line_id, 'customer_unknown', source_file, loaded_at FROM l
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_changes WHERE customer_id IS NOT NULL)
)
SELECT * FROM r
