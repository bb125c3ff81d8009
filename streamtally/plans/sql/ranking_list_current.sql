WITH recs AS (
  SELECT DISTINCT * FROM ranking_records
),
dec AS (
  SELECT topic, partition_id, record_offset, ts, ts_type,
    decode(unhex(replace(replace(replace(regexp_replace(regexp_replace(hex(key), '(..)', '\1 ', 'g'), '([0-7][0-9A-F] |(?:C[2-9A-F]|D[0-9A-F]) [89AB][0-9A-F] |E0 [AB][0-9A-F] [89AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] [89AB][0-9A-F] |ED [89][0-9A-F] [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )|(?:F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] )|(?:[0-9A-F][0-9A-F] )', '\1|', 'g'), ' |', ' '), '|', 'EFBFBD'), ' ', ''))) AS key,
    decode(unhex(replace(replace(replace(regexp_replace(regexp_replace(hex(value), '(..)', '\1 ', 'g'), '([0-7][0-9A-F] |(?:C[2-9A-F]|D[0-9A-F]) [89AB][0-9A-F] |E0 [AB][0-9A-F] [89AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] [89AB][0-9A-F] |ED [89][0-9A-F] [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )|(?:F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] )|(?:[0-9A-F][0-9A-F] )', '\1|', 'g'), ' |', ' '), '|', 'EFBFBD'), ' ', ''))) AS value
  FROM recs
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition_id, key ORDER BY record_offset DESC) AS place FROM dec WHERE key IS NOT NULL
)
SELECT topic, partition_id, key, record_offset, value FROM latest WHERE place = 1 AND value IS NOT NULL
