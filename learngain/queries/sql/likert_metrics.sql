-- uses: match_keyword_groups
SELECT
    group_id,
    CASE group_id
        WHEN 'role_clarity' THEN 'role clarity'
        WHEN 'practical' THEN 'practical application'
        WHEN 'usefulness' THEN 'training usefulness'
        WHEN 'new_learning' THEN 'new learning'
        WHEN 'recommendation' THEN 'training recommendation'
        ELSE 'confidence'
    END AS label,
    round_even(avg(pre) * 100, 0) / 100 AS avg_before,
    round_even(avg(post) * 100, 0) / 100 AS avg_after,
    round_even((avg(post) - avg(pre)) / avg(pre) * 100 * 100, 0) / 100 AS pct_increase,
    round_even(count(*) FILTER (pre >= 3) / nullif(count(pre), 0) * 100 * 100, 0) / 100 AS pct_agree_before,
    round_even(count(*) FILTER (post >= 3) / nullif(count(post), 0) * 100 * 100, 0) / 100 AS pct_agree_after
FROM (
    SELECT
        group_id,
        CASE WHEN timepoint = 'pre' THEN likert_score::DOUBLE END AS pre,
        CASE WHEN timepoint = 'post' THEN likert_score::DOUBLE END AS post
    FROM normalise_responses
    JOIN match_keyword_groups USING (question)
)
GROUP BY group_id
