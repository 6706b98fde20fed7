-- Directors and writers of each rated title as comma lists.
WITH d AS (
  WITH rt AS (
    WITH t AS (
      WITH raw AS (
        SELECT * FROM title_basics WHERE filmid IS DISTINCT FROM 'tconst'
      ), n AS (
        SELECT nullif(filmid, '\N') AS filmid, nullif(titletype, '\N') AS titletype,
               nullif(primarytitle, '\N') AS primarytitle, nullif(originaltitle, '\N') AS originaltitle,
               nullif(adult, '\N') AS adult, nullif(startyear, '\N') AS startyear,
               nullif(endyear, '\N') AS endyear, nullif(runtime_min, '\N') AS runtime_min,
               nullif(genres, '\N') AS genres
        FROM raw
      )
      SELECT filmid, titletype, primarytitle, originaltitle,
             CASE WHEN regexp_matches(adult, '^\s*[+-]?[0-9]+\s*$')
                  THEN TRY_CAST(regexp_extract(adult, '[+-]?[0-9]+') AS HUGEINT) = 1 END AS adult,
             CASE WHEN regexp_matches(startyear, '^\s*[+-]?[0-9]+\s*$')
                  THEN TRY_CAST(regexp_extract(startyear, '[+-]?[0-9]+') AS SMALLINT) END AS startyear,
             endyear,
             CASE WHEN regexp_matches(runtime_min, '^\s*[+-]?[0-9]+\s*$')
                  THEN TRY_CAST(regexp_extract(runtime_min, '[+-]?[0-9]+') AS BIGINT) END AS runtime_min,
             genres
      FROM n
    ), r AS (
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
    )
    SELECT t.filmid, t.titletype, t.primarytitle, t.startyear, t.runtime_min, t.genres,
           r.avg_rating, r.num_votes
    FROM t JOIN r ON t.filmid = r.filmid
    WHERE t.adult = false
  ), cn AS (
    WITH s AS (
      WITH c AS (
        SELECT nullif(filmid, '\N') AS filmid, nullif(directors, '\N') AS directors,
               nullif(writers, '\N') AS writers
        FROM title_crew
        WHERE filmid IS DISTINCT FROM 'tconst'
      )
      SELECT filmid,
             string_split(directors, ',')[1] AS dir1, string_split(directors, ',')[2] AS dir2,
             string_split(directors, ',')[3] AS dir3,
             string_split(writers, ',')[1] AS writer1, string_split(writers, ',')[2] AS writer2,
             string_split(writers, ',')[3] AS writer3
      FROM c
    ), p AS (
      SELECT nullif(id, '\N') AS id, nullif(name, '\N') AS name,
             nullif(birthyear, '\N') AS birthyear, nullif(deathyear, '\N') AS deathyear,
             nullif(profession, '\N') AS profession, nullif(knownfor, '\N') AS knownfor
      FROM name_basics
      WHERE id IS DISTINCT FROM 'nconst'
    )
    SELECT s.filmid,
           d1.name AS director1, d2.name AS director2, d3.name AS director3,
           w1.name AS writer1, w2.name AS writer2, w3.name AS writer3
    FROM s
    LEFT JOIN p d1 ON s.dir1 = d1.id
    LEFT JOIN p d2 ON s.dir2 = d2.id
    LEFT JOIN p d3 ON s.dir3 = d3.id
    LEFT JOIN p w1 ON s.writer1 = w1.id
    LEFT JOIN p w2 ON s.writer2 = w2.id
    LEFT JOIN p w3 ON s.writer3 = w3.id
  )
  SELECT rt.filmid, rt.titletype, rt.primarytitle, rt.startyear, rt.runtime_min, rt.genres,
         rt.avg_rating, rt.num_votes,
         cn.director1, cn.director2, cn.director3, cn.writer1, cn.writer2, cn.writer3
  FROM rt LEFT JOIN cn ON rt.filmid = cn.filmid
)
SELECT filmid,
       CASE WHEN director1 IS NULL AND director2 IS NULL AND director3 IS NULL THEN NULL
            ELSE concat_ws(', ', director1, director2, director3) END AS directors,
       CASE WHEN writer1 IS NULL AND writer2 IS NULL AND writer3 IS NULL THEN NULL
            ELSE concat_ws(', ', writer1, writer2, writer3) END AS writers
FROM d
