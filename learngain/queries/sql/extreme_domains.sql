-- uses: domain_difficulty
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY listed.position)::INT AS position, topic, pct_correct
FROM (
    (SELECT 'hardest' AS kind, * FROM domain_difficulty ORDER BY position LIMIT 3)
    UNION ALL
    (SELECT 'easiest' AS kind, * FROM domain_difficulty ORDER BY position DESC LIMIT 3)
) AS listed
