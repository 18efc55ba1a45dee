-- uses: normalise_responses
WITH lengths AS (SELECT unnest([4, 6, 8, 10, 16]) AS n_digits),
named AS (
    SELECT n_digits, left(sha256(player), n_digits) AS pseudonym
    FROM lengths, (SELECT DISTINCT player FROM normalise_responses WHERE player IS NOT NULL)
)
SELECT
    n_digits,
    count(pseudonym) AS n_players,
    count(DISTINCT pseudonym) AS n_pseudonyms,
    count(*) FILTER (n_holders > 1) AS n_confused
FROM lengths
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY n_digits, pseudonym) AS n_holders FROM named) USING (n_digits)
GROUP BY n_digits
