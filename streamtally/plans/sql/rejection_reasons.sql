WITH recs AS (SELECT DISTINCT topic, partition_id, record_offset, value FROM ranking_records),
dec AS (SELECT decode(unhex(replace(replace(replace(regexp_replace(regexp_replace(hex(value), '(..)', '\1 ', 'g'), '([0-7][0-9A-F] |(?:C[2-9A-F]|D[0-9A-F]) [89AB][0-9A-F] |E0 [AB][0-9A-F] [89AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] [89AB][0-9A-F] |ED [89][0-9A-F] [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )|(?:F0 (?:9[0-9A-F]|[AB][0-9A-F]) [89AB][0-9A-F] |F0 (?:9[0-9A-F]|[AB][0-9A-F]) |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] |E0 [AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] |ED [89][0-9A-F] )|(?:[0-9A-F][0-9A-F] )', '\1|', 'g'), ' |', ' '), '|', 'EFBFBD'), ' ', ''))) AS value FROM recs),
r AS (
  SELECT CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN NOT contains(rtrim(value, ','), ',') THEN 'too_few_fields'
    WHEN regexp_replace(string_split(rtrim(value, ','), ',')[-1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank_duration'
    WHEN NOT regexp_full_match(regexp_replace(string_split(rtrim(value, ','), ',')[-1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]+') THEN 'bad_duration'
  END AS reason
  FROM dec
)
SELECT reason, count(*)::BIGINT AS n_records FROM r WHERE reason IS NOT NULL GROUP BY reason
