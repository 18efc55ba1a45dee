-- uses: normalise_responses
SELECT
    topic,
    count(*) AS n_players,
    avg(fraction) AS avg_fraction_correct,
    round_even(count(*) FILTER (fraction >= 0.8) / count(*) * 100 * 100, 0) / 100 AS pct_meeting_target
FROM (
    SELECT topic, count(*) FILTER (is_correct) / count(*) AS fraction
    FROM normalise_responses
    WHERE player IS NOT NULL AND is_correct IS NOT NULL
    GROUP BY topic, player
)
GROUP BY topic
