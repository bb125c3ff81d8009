WITH lines AS (
  SELECT unnest(string_split(text, chr(10))) AS value FROM documents WHERE text IS NOT NULL
),
toks AS (SELECT CASE WHEN value IS NULL THEN NULL WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM lines),
words AS (SELECT unnest(f) AS word FROM toks)
SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word
