-- uses: wide_summary_report
SELECT
    session,
    count(*) AS n_pairs,
    avg(pre) AS pct_correct_before,
    avg(post) AS pct_correct_after,
    (avg(post) - avg(pre)) / nullif(100 - avg(pre), 0) AS class_gain,
    avg(CASE
        WHEN post > pre THEN (post - pre) / (100 - pre)
        WHEN post < pre THEN (post - pre) / pre
        WHEN pre NOT IN (0, 100) THEN 0
    END) AS mean_change
FROM (SELECT session, pct_correct_pre AS pre, pct_correct_post AS post FROM wide_summary_report)
WHERE pre IS NOT NULL AND post IS NOT NULL
GROUP BY session
