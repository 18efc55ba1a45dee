-- uses: word_counts
SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS position, word, count
FROM word_counts
QUALIFY position <= 20
