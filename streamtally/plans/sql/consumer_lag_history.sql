WITH recs AS (
  SELECT DISTINCT topic, partition_id, record_offset, ts FROM ranking_records
),
ends AS (
  SELECT c.commit_id, min(r.record_offset) FILTER (r.ts > c.committed_at) AS later, max(r.record_offset) + 1 AS last
  FROM offset_commits c LEFT JOIN recs r ON r.topic = c.topic AND r.partition_id = c.partition_id GROUP BY ALL
)
SELECT commit_id, consumer, topic, partition_id, committed_at, next_offset,
  coalesce(later, last, 0) AS end_offset, coalesce(later, last, 0) - next_offset AS offset_lag
FROM offset_commits JOIN ends USING (commit_id)
