-- uses: union_exports
WITH membership AS (
    SELECT DISTINCT group_name, question
    FROM (SELECT DISTINCT question FROM union_exports)
    JOIN keyword_groups ON contains(lower(question), lower(keyword))
),
grouped AS (
    SELECT
        group_name, agrees,
        CASE WHEN timepoint = 'pre' THEN score::DOUBLE END AS pre,
        CASE WHEN timepoint = 'post' THEN score::DOUBLE END AS post
    FROM union_exports
    JOIN membership USING (question)
    LEFT JOIN rating_scale ON lower(answer) = answer_text
)
SELECT
    group_name,
    count(pre) AS n_before,
    count(post) AS n_after,
    round_even(avg(pre) * 100, 0) / 100 AS avg_before,
    round_even(avg(post) * 100, 0) / 100 AS avg_after,
    round_even((avg(post) - avg(pre)) / nullif(avg(pre), 0) * 100 * 100, 0) / 100 AS pct_increase,
    round_even(count(pre) FILTER (agrees) / nullif(count(pre), 0) * 100 * 100, 0) / 100 AS pct_agree_before,
    round_even(count(post) FILTER (agrees) / nullif(count(post), 0) * 100 * 100, 0) / 100 AS pct_agree_after
FROM grouped
GROUP BY group_name
