-- uses: wide_summary_report
WITH cohorts AS (
    SELECT
        player, session,
        coalesce(any_value(role ORDER BY source_file, source_row), '(unknown)') AS first_role,
        coalesce(any_value(team ORDER BY source_file, source_row), '(unknown)') AS first_team,
        coalesce(any_value(experience ORDER BY source_file, source_row), '(unknown)') AS first_experience
    FROM normalise_responses
    GROUP BY player, session
)
SELECT
    mask::INT AS pooled,
    if(mask & 4 > 0, '(all)', first_role) AS role,
    if(mask & 2 > 0, '(all)', first_team) AS team,
    if(mask & 1 > 0, '(all)', first_experience) AS experience,
    count(*) AS n_enrolments,
    round_even(avg(final_score_pre) * 100, 0) / 100 AS avg_before,
    round_even(avg(final_score_post) * 100, 0) / 100 AS avg_after,
    round_even(sum(improved_flag) / count(*) * 100 * 100, 0) / 100 AS pct_improved,
    round_even(sum(meets_target_after) / count(*) * 100 * 100, 0) / 100 AS pct_target_after
FROM wide_summary_report JOIN cohorts USING (player, session), range(8) AS masks(mask)
GROUP BY 1, 2, 3, 4
