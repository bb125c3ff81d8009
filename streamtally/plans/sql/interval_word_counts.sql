WITH toks AS (
  SELECT line_id, arrived_at, CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM word_lines
),
words AS (
  SELECT line_id, arrived_at, unnest(f) AS word, generate_subscripts(f, 1) - 1 AS pos FROM toks
)
SELECT make_timestamp(epoch_us(arrived_at) - ((epoch_us(arrived_at) % 8000000) + 8000000) % 8000000) AS interval_start, word, count(*)::BIGINT AS cnt FROM words GROUP BY 1, 2
