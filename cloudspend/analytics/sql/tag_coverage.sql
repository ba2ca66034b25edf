WITH charged AS {{charges}},
tagged AS (
    SELECT *, row_number() OVER (PARTITION BY line_id, tag.key) AS mention
    FROM (SELECT *, unnest(tags) AS tag FROM charged)
    WHERE tag.key <> '' AND tag.value <> ''
), totals AS (
    SELECT ou, year, month, sum(amount) AS whole FROM charged GROUP BY ALL
)
SELECT ou, year, month, tag.key AS tag_key, sum(amount) FILTER (mention = 1) AS tagged_cost,
       tagged_cost / nullif(max(whole), 0) AS cost_share,
       count(DISTINCT tag.value) AS value_count, count(DISTINCT resource_id) AS resource_count
FROM tagged JOIN totals USING (ou, year, month)
GROUP BY ou, year, month, tag.key
