WITH recs AS (SELECT DISTINCT topic, partition_id, record_offset, value, ts FROM ranking_records),
dec AS (SELECT ts, decode(unhex(replace(replace(replace(regexp_replace(regexp_replace(hex(value), '(..)', '\1 ', 'g'), '([0-7][0-9A-F] |(?:C[2-9A-F]|D[0-9A-F]) [89AB][0-9A-F] |E0 [AB][0-9A-F] [89AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] [89AB][0-9A-F] |ED [89][0-9A-F] [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )|(?:F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] )|(?:[0-9A-F][0-9A-F] )', '\1|', 'g'), ' |', ' '), '|', 'EFBFBD'), ' ', ''))) AS value FROM recs),
f AS (SELECT ts, rtrim(value, ',') AS s FROM dec WHERE value IS NOT NULL),
t AS (
  SELECT ts, regexp_replace(string_split(s, ',')[-2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS video_type,
    regexp_replace(string_split(s, ',')[-1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dur_text
  FROM f WHERE contains(s, ',')
),
d AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, video_type
  FROM t WHERE regexp_full_match(dur_text, '[0-9]+')
),
c AS (SELECT day, video_type, count(*)::BIGINT AS cnt FROM d GROUP BY 1, 2)
SELECT day, video_type, cnt, CAST(cnt AS DOUBLE) / sum(cnt) OVER (PARTITION BY day) AS share FROM c
