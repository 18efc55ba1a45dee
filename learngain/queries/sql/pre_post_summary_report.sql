-- uses: normalise_responses
SELECT
    player, session, session_name, timepoint,
    max(total_score) AS final_score,
    count(is_correct) AS total_questions,
    count(*) FILTER (is_correct) AS num_correct,
    round_even(num_correct / nullif(total_questions, 0) * 100 * 100, 0) / 100 AS pct_correct,
    avg(answer_time_sec) AS avg_answer_time_sec
FROM normalise_responses
WHERE player IS NOT NULL
GROUP BY player, session, session_name, timepoint
