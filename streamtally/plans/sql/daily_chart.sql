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
),
prefixes AS (
  SELECT file_name, f[:-3] AS before_type, list_transform(f[:-3], lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS trimmed FROM entries
),
located AS (
  SELECT *, list_position(list_transform(trimmed, lambda x: regexp_full_match(x, '[0-9]+')), true) AS place FROM prefixes
),
titled AS (
  SELECT try_cast(regexp_extract(file_name, '^rank-(\d{4}-\d{2}-\d{2})-', 1) AS DATE) AS chart_date,
    coalesce(try_cast(trimmed[place] AS INTEGER), 2147483647) AS list_rank,
    regexp_replace(array_to_string(before_type[place + 1:], ','), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title
  FROM located WHERE place > 0
),
daily AS (
  SELECT chart_date, title, min(list_rank) AS chart_rank FROM titled WHERE chart_date IS NOT NULL AND title <> '' GROUP BY ALL
),
days AS (
  SELECT chart_date, lag(chart_date) OVER (ORDER BY chart_date) AS day_before FROM (SELECT DISTINCT chart_date FROM daily)
)
SELECT d.chart_date, d.title, d.chart_rank, p.chart_rank AS prev_rank,
  min(d.chart_rank) OVER w AS peak_rank, count(*) OVER w AS days_listed
FROM daily d JOIN days USING (chart_date) LEFT JOIN daily p ON p.title = d.title AND p.chart_date = days.day_before
WINDOW w AS (PARTITION BY d.title ORDER BY d.chart_date)
