WITH ledger AS (
  SELECT consumer, topic, partition_id, next_offset, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY consumer, topic, partition_id
                                 ORDER BY committed_at DESC, commit_id DESC) AS rn
    FROM offset_commits) WHERE rn = 1
),
positions AS (
  SELECT c.consumer, p.topic, p.partition_id, coalesce(l.next_offset, 0)::BIGINT AS next_offset,
    l.next_offset IS NOT NULL AS from_ledger
  FROM (VALUES ('rank-stats'), ('offset-audit')) c(consumer)
  CROSS JOIN (SELECT DISTINCT topic, partition_id FROM topic_partitions) p
  LEFT JOIN ledger l ON l.consumer = c.consumer AND l.topic = p.topic AND l.partition_id = p.partition_id
),
recs AS (SELECT DISTINCT topic, partition_id, record_offset FROM ranking_records),
ends AS (SELECT topic, partition_id, max(record_offset) + 1 AS end_offset FROM recs GROUP BY 1, 2),
pending AS (
  SELECT p.consumer, p.topic, p.partition_id, count(*) AS n FROM positions p
  JOIN recs r ON r.topic = p.topic AND r.partition_id = p.partition_id AND r.record_offset >= p.next_offset
  GROUP BY 1, 2, 3
)
SELECT p.consumer, p.topic, p.partition_id, p.next_offset AS position, coalesce(e.end_offset, 0)::BIGINT AS end_offset,
  (coalesce(e.end_offset, 0) - p.next_offset)::BIGINT AS offset_lag, coalesce(n.n, 0)::BIGINT AS pending_records
FROM positions p
LEFT JOIN ends e ON e.topic = p.topic AND e.partition_id = p.partition_id
LEFT JOIN pending n ON n.consumer = p.consumer AND n.topic = p.topic AND n.partition_id = p.partition_id
