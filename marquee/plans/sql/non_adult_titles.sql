-- Titles whose adult flag is false (unknown counts as adult).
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
)
SELECT * FROM t WHERE adult = false
