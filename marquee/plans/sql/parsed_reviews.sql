-- Countable review messages, one row per message id.
WITH m AS (
  SELECT msg_partition, msg_offset, any_value(value) AS value, any_value(sent_at) AS sent_at
  FROM review_messages GROUP BY msg_partition, msg_offset
), v AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS js FROM m
), j AS (
  SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS is_object FROM v
), o AS (
  SELECT *, CASE WHEN is_object THEN js END AS obj FROM j
), f AS (
  SELECT *,
         CASE WHEN is_object AND json_type(obj, '$.film') = 'VARCHAR'
              THEN json_extract_string(obj, '$.film') END AS film,
         CASE WHEN NOT is_object THEN NULL
              WHEN json_type(obj, '$.review') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(obj, '$.review') AS BIGINT)
              WHEN json_type(obj, '$.review') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(obj, '$.review'), '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(regexp_extract(json_extract_string(obj, '$.review'), '[+-]?[0-9]+') AS BIGINT)
         END AS score
  FROM o
), d AS (
  SELECT *,
         CASE WHEN NOT is_object THEN 'malformed'
              WHEN film IS NULL OR film = '' THEN 'no_film'
              WHEN score IS NULL OR score < 1 OR score > 10 THEN 'bad_score' END AS reason
  FROM f
)
SELECT msg_partition, msg_offset, film AS film_key, score AS review, sent_at
FROM d WHERE reason IS NULL
