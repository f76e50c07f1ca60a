WITH mini AS (
  SELECT CAST(row_number() OVER (ORDER BY age_band NULLS FIRST, income_band NULLS FIRST, loyalty_tier NULLS FIRST) AS BIGINT) AS profile_key,
         age_band, income_band, loyalty_tier
  FROM (SELECT DISTINCT CASE WHEN 2026 - birth_year IS NULL THEN 'unknown' WHEN 2026 - birth_year < 25 THEN 'under 25'
              WHEN 2026 - birth_year < 40 THEN '25-39' WHEN 2026 - birth_year < 60 THEN '40-59' ELSE '60+' END AS age_band,
         CASE WHEN annual_income IS NULL THEN 'unknown' WHEN annual_income < 30000 THEN 'under 30k'
              WHEN annual_income < 60000 THEN '30k-60k' WHEN annual_income < 100000 THEN '60k-100k' ELSE '100k+' END AS income_band, loyalty_tier FROM customer_changes WHERE op IN ('I', 'U'))
)
SELECT * FROM mini
