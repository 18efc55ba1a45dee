-- uses: score_kpis target_attainment topic_improvement likert_metrics confidence_attainment lowest_questions
-- uses: extreme_domains extreme_questions role_rating_improved confidence_change
-- uses: planned_change_rate domain_proficiency
WITH placed_groups AS (
    SELECT *, list_position([
        'role_clarity', 'confidence_1', 'confidence_2', 'confidence_3',
        'practical', 'usefulness', 'new_learning', 'recommendation'
    ], group_id) AS place
    FROM likert_metrics
),
figure_rows(section, place, metrics, figures, value_text) AS (
    SELECT 1, 1, [
        'Average knowledge score before training',
        'Average knowledge score after training',
        'Average percentage‑point improvement',
        'Percentage of participants whose scores improved'
    ], [avg_before, avg_after, avg_improvement, pct_improved], NULL::VARCHAR
    FROM score_kpis
    UNION ALL
    SELECT 2, 1, [
        'Percentage of participants meeting target proficiency before training',
        'Percentage of participants meeting target proficiency after training'
    ], [pct_before, pct_after], NULL
    FROM target_attainment
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY topic), [
        'Knowledge percentage correct – ' || topic || ' before training',
        'Knowledge percentage correct – ' || topic || ' after training',
        'Knowledge improvement – ' || topic
    ], [pct_correct_before, pct_correct_after, improvement], NULL
    FROM topic_improvement
    UNION ALL
    SELECT if(place <= 6, 4, 13), place, [
        'Average ' || label || ' before training',
        'Average ' || label || ' after training',
        'Percent increase in average ' || label,
        'Percent of participants rating ' || label || ' as Agree or Strongly Agree before training',
        'Percent of participants rating ' || label || ' as Agree or Strongly Agree after training'
    ], [avg_before, avg_after, pct_increase, pct_agree_before, pct_agree_after], NULL
    FROM placed_groups
    UNION ALL
    SELECT 5, 1, [
        'Target confidence score after training',
        'Percent of participants meeting the confidence target after training'
    ], [target, pct_meeting_target], NULL
    FROM confidence_attainment
    WHERE 'confidence' IN (SELECT label FROM likert_metrics)
    UNION ALL
    SELECT 6, position, ['Lowest‑scoring question – ''' || question || ''''], [pct_correct], NULL
    FROM lowest_questions
    UNION ALL
    SELECT 7, position, ['Domain difficulty – ' || topic], [pct_correct], NULL
    FROM domain_difficulty
    UNION ALL
    SELECT 8, row_number() OVER (ORDER BY kind DESC, position),
        [if(kind = 'hardest', 'Hardest', 'Easiest') || ' domain – ' || topic], [pct_correct], NULL
    FROM extreme_domains
    UNION ALL
    SELECT 9, row_number() OVER (ORDER BY session, timepoint = 'pre', kind DESC),
        [if(kind = 'hardest', 'Hardest', 'Easiest')
            || printf(' knowledge question – session %s (%s)', session, timepoint)],
        [NULL], '"' || question || printf('" (%.2f%%)', pct_correct)
    FROM extreme_questions
    UNION ALL
    SELECT 10, 1, ['Percent of participants whose role clarity rating improved'], [pct_improved], NULL
    FROM role_rating_improved
    UNION ALL
    SELECT 11, 1, ['Average confidence change (after – before)'], [avg_change], NULL
    FROM confidence_change
    WHERE 'confidence' IN (SELECT label FROM likert_metrics)
    UNION ALL
    SELECT 12, 1, ['Percent of participants who identified at least one planned change'], [pct_planned], NULL
    FROM planned_change_rate
    WHERE n_rows > 0
    UNION ALL
    SELECT 14, row_number() OVER (ORDER BY topic),
        ['Percent of participants meeting target (80 %) in domain ' || topic], [pct_meeting_target], NULL
    FROM domain_proficiency
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY place, nth)::INT AS position, metric, value, value_text
FROM (
    SELECT *, generate_subscripts(metrics, 1) AS nth, unnest(metrics) AS metric, unnest(figures) AS value
    FROM figure_rows
)
