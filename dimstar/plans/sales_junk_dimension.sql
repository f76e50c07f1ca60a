SELECT CAST(row_number() OVER (ORDER BY tender_type NULLS FIRST, entry_mode NULLS FIRST, loyalty_scanned NULLS FIRST) AS BIGINT) AS junk_key,
       tender_type, entry_mode, loyalty_scanned, CAST(count(*) AS BIGINT) AS line_count
FROM (SELECT DISTINCT * FROM pos_lines) GROUP BY tender_type, entry_mode, loyalty_scanned
