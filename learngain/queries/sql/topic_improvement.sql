-- uses: topic_accuracy
SELECT
    topic,
    pre.pct_correct AS pct_correct_before,
    post.pct_correct AS pct_correct_after,
    round_even((post.pct_correct - pre.pct_correct) * 100, 0) / 100 AS improvement
FROM topic_accuracy AS pre
JOIN topic_accuracy AS post USING (topic)
WHERE pre.timepoint = 'pre' AND post.timepoint = 'post'
