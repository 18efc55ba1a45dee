WITH delivered AS (SELECT NULL::BIGINT AS delivery_id, * FROM sheet_rows UNION ALL BY NAME SELECT * FROM reexport_rows),
versions AS (
    SELECT source_file, delivery_id, max(exported_at) AS exported_at, strftime(max(landed_at), '%Y-%m') AS arrived
    FROM delivered
    GROUP BY source_file, delivery_id
),
months AS (SELECT arrived AS month, row_number() OVER (ORDER BY arrived) AS step FROM versions GROUP BY arrived),
newest AS (
    SELECT
        step, source_file, delivery_id,
        lower(regexp_extract(source_file, '[^/]*$')) AS name,
        regexp_extract(name, 'rmf([0-9]{2})', 1) AS session,
        CASE WHEN contains(name, 'pre') THEN 'pre' WHEN contains(name, 'post') THEN 'post' END AS timepoint
    FROM months JOIN versions ON arrived <= month
    WINDOW by_age AS (PARTITION BY step, source_file ORDER BY exported_at DESC, delivery_id DESC NULLS LAST)
    QUALIFY row_number() OVER by_age = 1
),
shown AS (SELECT * FROM newest WHERE session != '' AND timepoint IS NOT NULL),
sent AS (SELECT *, try_cast(if(contains(total_score, '_'), NULL, total_score) AS DOUBLE) AS total FROM delivered),
attempts AS (
    SELECT step, player, session, timepoint, max(total) FILTER (isfinite(total)) AS score
    FROM shown
    JOIN sent ON sent.source_file = shown.source_file AND sent.delivery_id IS NOT DISTINCT FROM shown.delivery_id
    WHERE player IS NOT NULL
    GROUP BY ALL
),
enrolments AS (
    SELECT step, max(score) FILTER (timepoint = 'pre') AS pre, max(score) FILTER (timepoint = 'post') AS post
    FROM attempts
    GROUP BY step, player, session
),
restated AS (
    SELECT step FROM (SELECT * REPLACE (step + 1 AS step) FROM attempts WHERE score IS NOT NULL EXCEPT FROM attempts)
)
SELECT
    month,
    (SELECT count(*) FROM shown WHERE shown.step = months.step) AS n_files,
    count(enrolments.step) AS n_enrolments,
    round_even(avg(pre) * 100, 0) / 100 AS avg_before,
    round_even(avg(post) * 100, 0) / 100 AS avg_after,
    round_even((avg(post) - avg(pre)) * 100, 0) / 100 AS avg_improvement,
    round_even(count(*) FILTER (post > pre) / nullif(n_enrolments, 0) * 100 * 100, 0) / 100 AS pct_improved,
    round_even(count(*) FILTER (pre >= 6000) / nullif(n_enrolments, 0) * 100 * 100, 0) / 100 AS pct_target_before,
    round_even(count(*) FILTER (post >= 6000) / nullif(n_enrolments, 0) * 100 * 100, 0) / 100 AS pct_target_after,
    (SELECT count(*) FROM restated WHERE restated.step = months.step) AS n_restated
FROM months LEFT JOIN enrolments ON enrolments.step = months.step
GROUP BY month, months.step
