-- uses: normalise_responses
SELECT
    question,
    count(*) AS n_answers,
    count(*) FILTER (answer_time_sec < 1) AS n_hasty,
    median(answer_time_sec) AS median_sec,
    avg(answer_time_sec) FILTER (is_correct) AS avg_right_sec,
    avg(answer_time_sec) FILTER (NOT is_correct) AS avg_wrong_sec
FROM normalise_responses
WHERE is_correct IS NOT NULL AND question IS NOT NULL AND answer_time_sec >= 0
GROUP BY question
