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
)
SELECT consumer, topic, partition_id, next_offset, from_ledger FROM positions
