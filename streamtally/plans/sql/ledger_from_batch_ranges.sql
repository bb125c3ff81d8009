WITH recs AS (SELECT DISTINCT topic, partition_id, record_offset, ts FROM ranking_records),
ranges AS (
  SELECT make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 10000000) + 10000000) % 10000000) AS interval_start, topic, partition_id,
    min(record_offset) AS from_offset, (max(record_offset) + 1) AS until_offset, count(*)::BIGINT AS n_records
  FROM recs GROUP BY 1, 2, 3
),
last AS (SELECT topic, partition_id, arg_max(until_offset, interval_start) AS next_offset FROM ranges GROUP BY 1, 2),
parts AS (SELECT DISTINCT topic, partition_id FROM topic_partitions)
SELECT p.topic, p.partition_id, coalesce(l.next_offset, 0)::BIGINT AS next_offset, l.next_offset IS NOT NULL AS has_records
FROM parts p LEFT JOIN last l USING (topic, partition_id)
