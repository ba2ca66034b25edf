WITH named AS (
    SELECT unnest(['service', 'region', 'usage_type']) AS dimension,
           unnest([service, region, usage_type]) AS spelling, amount
    FROM {{silver_records}}
), spellings AS (
    SELECT dimension, spelling, sum(amount::DECIMAL(30, 10)) AS cost,
           lower(trim(regexp_replace(spelling, '[\s\p{Z}]+', ' ', 'g'))) AS folded
    FROM named
    WHERE spelling IS NOT NULL
    GROUP BY dimension, spelling
)
SELECT dimension, spelling,
       first_value(spelling) OVER (PARTITION BY dimension, folded ORDER BY cost DESC, spelling)
           AS usual_spelling,
       count(*) OVER (PARTITION BY dimension, folded) AS spelling_count,
       cost::DOUBLE AS total_cost_usd
FROM spellings
QUALIFY spelling_count > 1
