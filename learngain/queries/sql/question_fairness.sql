-- uses: normalise_responses
WITH levelled AS (
    SELECT
        question, experience, is_correct,
        least(floor((sum(is_correct::INT) OVER attempt - is_correct::INT) / (count(*) OVER attempt - 1) * 5), 4)
            AS level
    FROM normalise_responses
    WHERE player IS NOT NULL AND is_correct IS NOT NULL
    WINDOW attempt AS (PARTITION BY player, session, timepoint)
    QUALIFY count(*) OVER attempt > 1
),
two_by_two AS (
    SELECT
        question, own.experience,
        count(*) FILTER (answer.experience = own.experience AND is_correct) AS a,
        count(*) FILTER (answer.experience = own.experience AND NOT is_correct) AS b,
        count(*) FILTER (answer.experience != own.experience AND is_correct) AS c,
        count(*) FILTER (answer.experience != own.experience AND NOT is_correct) AS d
    FROM (SELECT DISTINCT question, level, experience FROM levelled WHERE experience IS NOT NULL) AS own
    JOIN levelled AS answer USING (question, level)
    GROUP BY question, level, own.experience
),
margins AS (SELECT *, (a + b + c + d)::DOUBLE AS n, (a + b) * (a + c) / n AS expected FROM two_by_two)
SELECT
    question, experience,
    sum(a + b)::BIGINT AS n_answers,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
    pow(greatest(abs(sum(a - expected)) - 0.5, 0), 2)
        / nullif(sum(expected * (c + d) * (b + d) / n / nullif(n - 1, 0)), 0) AS chi_square,
    round(least(sum(expected - greatest(0, a - d)), sum(a + least(b, c) - expected)), 6) >= 5
        AND sum(a - expected) < 0 AND chi_square >= 6.635 AS works_against
FROM margins
GROUP BY question, experience
