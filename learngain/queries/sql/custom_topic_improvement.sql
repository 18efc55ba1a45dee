-- uses: normalise_responses
WITH reclassified AS (
    SELECT timepoint, is_correct, coalesce(
        (SELECT min_by(rule.topic, rule_id) FROM topic_rules AS rule WHERE contains(lower(question), lower(keyword))),
        'Other'
    ) AS topic
    FROM normalise_responses
),
accuracy AS (
    SELECT
        timepoint, topic,
        round_even(count(*) FILTER (is_correct) / nullif(count(is_correct), 0) * 100 * 100, 0) / 100 AS pct_correct
    FROM reclassified
    GROUP BY timepoint, topic
)
SELECT
    topic,
    pre.pct_correct AS pct_correct_before,
    post.pct_correct AS pct_correct_after,
    round_even((post.pct_correct - pre.pct_correct) * 100, 0) / 100 AS improvement
FROM accuracy AS pre
JOIN accuracy AS post USING (topic)
WHERE pre.timepoint = 'pre' AND post.timepoint = 'post'
