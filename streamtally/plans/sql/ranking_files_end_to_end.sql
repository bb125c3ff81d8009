WITH files AS (
  SELECT file_name, string_agg(line || chr(10), '' ORDER BY byte_offset) AS content FROM rank_file_lines GROUP BY file_name
),
lines AS (
  SELECT file_name, unnest(string_split(regexp_replace(replace(replace(content, chr(13) || chr(10), chr(10)), chr(13), chr(10)), '\n$', ''), chr(10))) AS line FROM files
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
),
requests AS (
  SELECT * FROM publish_requests WHERE burst_size >= 1
)
SELECT topic, 'records' AS table_name, 'all' AS row_key, count(*) AS n FROM requests JOIN lines USING (file_name) GROUP BY ALL
UNION ALL
SELECT topic, 'type_counts', video_type, count(*) FROM requests JOIN entries USING (file_name) GROUP BY ALL
UNION ALL
SELECT topic, 'duration_counts', CAST(dur_type AS VARCHAR), count(*) FROM requests JOIN entries USING (file_name) GROUP BY ALL
