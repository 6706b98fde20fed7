-- First three director and writer ids per title.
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
