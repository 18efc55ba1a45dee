-- uses: pre_post_summary_report merge_reexports
WITH merged AS (
    SELECT
        player,
        regexp_extract(name, 'rmf([0-9][0-9])', 1) AS session,
        if(contains(name, 'pre'), 'pre', 'post') AS timepoint,
        has_outcome AND coalesce(lower(answer), '') NOT IN ('strongly disagree', 'disagree', 'agree', 'strongly agree')
            AS is_knowledge,
        lower(outcome) = 'correct' AS is_right,
        CASE WHEN regexp_full_match(total_score, '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')
            THEN try_cast(total_score AS DOUBLE)
        END AS total
    FROM (SELECT *, lower(string_split(source_file, '/')[-1]) AS name FROM merge_reexports)
    WHERE player IS NOT NULL AND regexp_matches(name, 'rmf[0-9][0-9]') AND regexp_matches(name, 'pre|post')
),
rebuilt AS (
    SELECT
        player, session, timepoint,
        max(total) FILTER (isfinite(total)) AS final_score,
        count(*) FILTER (is_knowledge) AS total_questions,
        count(*) FILTER (is_knowledge AND is_right) AS num_correct
    FROM merged
    GROUP BY player, session, timepoint
)
SELECT
    player, session, timepoint,
    CASE WHEN o.num_correct IS NULL THEN 'insert' WHEN n.num_correct IS NULL THEN 'delete' ELSE 'update' END AS change,
    o.final_score AS final_score_old, n.final_score AS final_score_new,
    o.total_questions AS total_questions_old, n.total_questions AS total_questions_new,
    o.num_correct AS num_correct_old, n.num_correct AS num_correct_new
FROM pre_post_summary_report AS o
FULL JOIN rebuilt AS n USING (player, session, timepoint)
WHERE o.final_score IS DISTINCT FROM n.final_score
    OR o.total_questions IS DISTINCT FROM n.total_questions
    OR o.num_correct IS DISTINCT FROM n.num_correct
