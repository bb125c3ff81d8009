WITH recs AS (
  SELECT DISTINCT * FROM ranking_records
),
dec AS (
  SELECT topic, partition_id, record_offset, ts, ts_type,
    decode(unhex(replace(replace(replace(regexp_replace(regexp_replace(hex(key), '(..)', '\1 ', 'g'), '([0-7][0-9A-F] |(?:C[2-9A-F]|D[0-9A-F]) [89AB][0-9A-F] |E0 [AB][0-9A-F] [89AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] [89AB][0-9A-F] |ED [89][0-9A-F] [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )|(?:F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] )|(?:[0-9A-F][0-9A-F] )', '\1|', 'g'), ' |', ' '), '|', 'EFBFBD'), ' ', ''))) AS key,
    decode(unhex(replace(replace(replace(regexp_replace(regexp_replace(hex(value), '(..)', '\1 ', 'g'), '([0-7][0-9A-F] |(?:C[2-9A-F]|D[0-9A-F]) [89AB][0-9A-F] |E0 [AB][0-9A-F] [89AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] [89AB][0-9A-F] |ED [89][0-9A-F] [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )|(?:F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] )|(?:[0-9A-F][0-9A-F] )', '\1|', 'g'), ' |', ' '), '|', 'EFBFBD'), ' ', ''))) AS value
  FROM recs
),
fields AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM dec
),
parsed AS (
  SELECT *,
    CASE WHEN len(f) >= 2 THEN regexp_replace(f[-2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS video_type,
    CASE WHEN len(f) >= 2 THEN regexp_replace(f[-1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS dur_text
  FROM fields
),
checked AS (
  SELECT *, coalesce(regexp_full_match(dur_text, '[0-9]+'), false) AS is_valid FROM parsed
),
entries AS (
  SELECT *,
    CASE WHEN dur_s BETWEEN 0 AND 600 THEN 0 WHEN dur_s BETWEEN 601 AND 1200 THEN 1
         WHEN dur_s BETWEEN 1201 AND 1800 THEN 2 WHEN dur_s BETWEEN 1801 AND 2400 THEN 3
         ELSE 5 END AS dur_type
  FROM (SELECT *, coalesce(try_cast(dur_text AS INTEGER), 2147483647) AS dur_s FROM checked WHERE is_valid)
)
SELECT dur_type, count(*)::BIGINT AS cnt FROM entries GROUP BY dur_type
