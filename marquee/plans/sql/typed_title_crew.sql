-- Crew dump typed: header rows dropped, \N as NULL.
SELECT nullif(filmid, '\N') AS filmid, nullif(directors, '\N') AS directors,
       nullif(writers, '\N') AS writers
FROM title_crew
WHERE filmid IS DISTINCT FROM 'tconst'
