WITH eff AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_changes)
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), t1 AS (
  SELECT u.customer_id, u.full_name, u.email, u.city, u.state, u.segment, u.loyalty_tier, u.birth_year,
         u.annual_income, (la.op = 'D') AS is_deleted, u.changed_at AS updated_at
  FROM (SELECT * FROM eff WHERE op <> 'D' QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1) u
  JOIN (SELECT * FROM eff QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1) la
    USING (customer_id)
), mini AS (
  SELECT CAST(row_number() OVER (ORDER BY age_band NULLS FIRST, income_band NULLS FIRST, loyalty_tier NULLS FIRST) AS BIGINT) AS profile_key,
         age_band, income_band, loyalty_tier
  FROM (SELECT DISTINCT CASE WHEN 2026 - birth_year IS NULL THEN 'unknown' WHEN 2026 - birth_year < 25 THEN 'under 25'
              WHEN 2026 - birth_year < 40 THEN '25-39' WHEN 2026 - birth_year < 60 THEN '40-59' ELSE '60+' END AS age_band,
         CASE WHEN annual_income IS NULL THEN 'unknown' WHEN annual_income < 30000 THEN 'under 30k'
              WHEN annual_income < 60000 THEN '30k-60k' WHEN annual_income < 100000 THEN '60k-100k' ELSE '100k+' END AS income_band, loyalty_tier FROM customer_changes WHERE op IN ('I', 'U'))
), live AS (
  SELECT customer_id, city, segment, loyalty_tier, CASE WHEN 2026 - birth_year IS NULL THEN 'unknown' WHEN 2026 - birth_year < 25 THEN 'under 25'
              WHEN 2026 - birth_year < 40 THEN '25-39' WHEN 2026 - birth_year < 60 THEN '40-59' ELSE '60+' END AS age_band,
         CASE WHEN annual_income IS NULL THEN 'unknown' WHEN annual_income < 30000 THEN 'under 30k'
              WHEN annual_income < 60000 THEN '30k-60k' WHEN annual_income < 100000 THEN '60k-100k' ELSE '100k+' END AS income_band FROM t1 WHERE NOT is_deleted
)
SELECT l.customer_id, l.city, l.segment, m.profile_key AS current_profile_key
FROM live l LEFT JOIN mini m
  ON l.age_band = m.age_band AND l.income_band = m.income_band AND l.loyalty_tier IS NOT DISTINCT FROM m.loyalty_tier
