WITH recs AS (
  SELECT DISTINCT topic, partition_id, record_offset, key, value FROM ranking_records WHERE value IS NOT NULL
)
SELECT r.topic, r.partition_id, r.record_offset, decode(unhex(replace(replace(replace(regexp_replace(regexp_replace(hex(r.key), '(..)', '\1 ', 'g'), '([0-7][0-9A-F] |(?:C[2-9A-F]|D[0-9A-F]) [89AB][0-9A-F] |E0 [AB][0-9A-F] [89AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] [89AB][0-9A-F] |ED [89][0-9A-F] [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )|(?:F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] )|(?:[0-9A-F][0-9A-F] )', '\1|', 'g'), ' |', ' '), '|', 'EFBFBD'), ' ', ''))) AS key
FROM recs r JOIN recs p
  ON p.topic = r.topic AND p.partition_id = r.partition_id AND p.record_offset = r.record_offset - 1
WHERE r.key IS NOT DISTINCT FROM p.key AND r.value = p.value
