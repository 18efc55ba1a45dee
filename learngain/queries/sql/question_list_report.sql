-- uses: normalise_responses
SELECT ordinal, question, printf('%03d: ', ordinal) || question AS entry
FROM (
    SELECT row_number() OVER (ORDER BY lower(question), question) AS ordinal, question
    FROM (SELECT DISTINCT question FROM normalise_responses WHERE question IS NOT NULL)
)
