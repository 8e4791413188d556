-- Category and country spellings that differ from their canonical form.
, v AS (
  SELECT 'category' AS column_name, category AS value,
         lower(regexp_replace(category, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS canonical FROM bronze
  UNION ALL
  SELECT 'country', country, upper(regexp_replace(country, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) FROM bronze
)
SELECT column_name, value, canonical, count(*) AS lines
FROM v WHERE value IS NOT NULL AND value <> canonical GROUP BY column_name, value, canonical
