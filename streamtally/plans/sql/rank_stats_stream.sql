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
),
ledger AS (
  SELECT consumer, topic, partition_id, next_offset, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY consumer, topic, partition_id
                                 ORDER BY committed_at DESC, commit_id DESC) AS rn
    FROM offset_commits) WHERE rn = 1
),
pos AS (
  SELECT topic, partition_id, next_offset FROM ledger WHERE consumer = 'rank-stats'
),
read AS (
  SELECT d.* FROM dec d LEFT JOIN pos p USING (topic, partition_id)
  WHERE d.record_offset >= coalesce(p.next_offset, 0)
),
ve2 AS (SELECT e.video_type, e.dur_type FROM entries e JOIN read r USING (topic, partition_id, record_offset)),
st AS (SELECT video_type, sum(coalesce(cnt, 0)) AS cnt FROM type_totals GROUP BY 1),
dt AS (SELECT video_type, count(*) AS cnt FROM ve2 GROUP BY 1),
sb AS (SELECT CAST(dur_type AS INTEGER) AS dur_type, sum(coalesce(cnt, 0)) AS cnt FROM bucket_totals GROUP BY 1),
db AS (SELECT dur_type, count(*) AS cnt FROM ve2 GROUP BY 1),
hi AS (SELECT topic, partition_id, max(record_offset) + 1 AS n FROM read GROUP BY 1, 2),
offs AS (
  SELECT coalesce(h.topic, p.topic) AS topic, coalesce(h.partition_id, p.partition_id) AS partition_id,
    coalesce(h.n, p.next_offset) AS n
  FROM hi h FULL OUTER JOIN pos p ON h.topic = p.topic AND h.partition_id = p.partition_id
)
SELECT 'type_counts' AS table_name, coalesce(st.video_type, dt.video_type) AS row_key,
  (coalesce(st.cnt, 0) + coalesce(dt.cnt, 0))::BIGINT AS n
FROM st FULL OUTER JOIN dt ON st.video_type = dt.video_type
UNION ALL
SELECT 'duration_counts', CAST(coalesce(sb.dur_type, db.dur_type) AS VARCHAR), (coalesce(sb.cnt, 0) + coalesce(db.cnt, 0))::BIGINT
FROM sb FULL OUTER JOIN db ON sb.dur_type = db.dur_type
UNION ALL
SELECT 'offsets', topic || '/' || CAST(partition_id AS VARCHAR), n::BIGINT FROM offs
