-- uses: observation_recency
SELECT * FROM observation_recency
