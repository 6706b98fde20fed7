-- Person names in the six crew slots of every title.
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
