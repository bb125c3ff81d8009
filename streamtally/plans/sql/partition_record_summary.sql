WITH recs AS (SELECT DISTINCT topic, partition_id, record_offset, ts FROM ranking_records),
stats AS (
  SELECT topic, partition_id, count(*) AS n_records, min(record_offset) AS first_offset,
    max(record_offset) + 1 AS end_offset, min(ts) AS first_ts, max(ts) AS last_ts
  FROM recs GROUP BY 1, 2
),
parts AS (SELECT DISTINCT topic, partition_id FROM topic_partitions)
SELECT p.topic, p.partition_id, coalesce(s.n_records, 0)::BIGINT AS n_records, s.first_offset, s.end_offset,
  timezone('UTC', s.first_ts) AS first_ts, timezone('UTC', s.last_ts) AS last_ts
FROM parts p LEFT JOIN stats s USING (topic, partition_id)
