-- Ratings dump typed: exact one-decimal mean, integer votes.
WITH n AS (
  SELECT nullif(filmid, '\N') AS filmid, nullif(avg_rating, '\N') AS avg_rating,
         nullif(num_votes, '\N') AS num_votes
  FROM title_ratings
  WHERE filmid IS DISTINCT FROM 'tconst'
)
SELECT filmid,
       CASE WHEN TRY_CAST(TRY_CAST(avg_rating AS DECIMAL(38,18)) AS DECIMAL(3,1))
                 = TRY_CAST(avg_rating AS DECIMAL(38,18))
            THEN TRY_CAST(avg_rating AS DECIMAL(3,1)) END AS avg_rating,
       CASE WHEN regexp_matches(num_votes, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(regexp_extract(num_votes, '[+-]?[0-9]+') AS BIGINT) END AS num_votes
FROM n
