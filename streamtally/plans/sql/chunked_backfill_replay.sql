WITH lines AS (
  SELECT DISTINCT file_name, byte_offset, line FROM rank_file_lines
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) - 1 AS line_no FROM lines
),
fields AS (
  SELECT *, CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END AS f FROM lines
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
SELECT 'type_counts' AS table_name, video_type AS row_key, count(*)::BIGINT AS n FROM entries GROUP BY 2
UNION ALL
SELECT 'duration_counts', CAST(dur_type AS VARCHAR), count(*)::BIGINT FROM entries GROUP BY 2
