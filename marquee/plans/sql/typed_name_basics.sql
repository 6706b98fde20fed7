-- Person dump typed: header rows dropped, \N as NULL.
SELECT nullif(id, '\N') AS id, nullif(name, '\N') AS name,
       nullif(birthyear, '\N') AS birthyear, nullif(deathyear, '\N') AS deathyear,
       nullif(profession, '\N') AS profession, nullif(knownfor, '\N') AS knownfor
FROM name_basics
WHERE id IS DISTINCT FROM 'nconst'
