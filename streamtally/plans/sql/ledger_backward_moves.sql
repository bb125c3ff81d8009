WITH w AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY consumer, topic, partition_id ORDER BY committed_at, commit_id) AS prev_offset
  FROM offset_commits
)
SELECT commit_id, consumer, topic, partition_id, prev_offset, next_offset, timezone('UTC', committed_at) AS committed_at FROM w
WHERE prev_offset IS NOT NULL AND next_offset < prev_offset
