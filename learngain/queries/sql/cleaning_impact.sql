-- uses: duplicate_exports player_name_variants
WITH redundant AS (
    SELECT source_file
    FROM duplicate_exports
    JOIN tag_exports USING (source_file)
    QUALIFY row_number() OVER (PARTITION BY first_file, session, timepoint ORDER BY source_file) > 1
),
without_copies AS (SELECT * FROM normalise_responses ANTI JOIN redundant USING (source_file)),
staged AS (
    SELECT 'as_exported' AS stage, player AS person, session, timepoint, total_score, is_correct
    FROM normalise_responses
    UNION ALL
    SELECT 'cleaned', coalesce(name_key, player), session, timepoint, total_score, is_correct
    FROM without_copies
    LEFT JOIN player_name_variants USING (player)
),
enrolments AS (
    SELECT
        stage,
        count(is_correct) AS n_questions,
        max(total_score) FILTER (timepoint = 'pre') AS pre,
        max(total_score) FILTER (timepoint = 'post') AS post
    FROM staged
    WHERE person IS NOT NULL
    GROUP BY stage, person, session
)
SELECT
    stage,
    coalesce(sum(n_questions), 0)::BIGINT AS n_answers,
    count(enrolments.stage) AS n_enrolments,
    round_even(avg(pre) * 100, 0) / 100 AS avg_before,
    round_even(avg(post) * 100, 0) / 100 AS avg_after,
    round_even((avg(post) - avg(pre)) * 100, 0) / 100 AS avg_improvement,
    round_even(count(*) FILTER (post > pre) / nullif(n_enrolments, 0) * 100 * 100, 0) / 100 AS pct_improved,
    round_even(count(*) FILTER (pre >= 6000) / nullif(n_enrolments, 0) * 100 * 100, 0) / 100 AS pct_target_before,
    round_even(count(*) FILTER (post >= 6000) / nullif(n_enrolments, 0) * 100 * 100, 0) / 100 AS pct_target_after
FROM (VALUES ('as_exported'), ('cleaned')) AS stages(stage)
LEFT JOIN enrolments USING (stage)
GROUP BY stages.stage
