SELECT request_id, file_name, burst_size,
  CASE WHEN burst_size < 1 THEN 'bad_burst_size' ELSE 'missing_file' END AS reason
FROM publish_requests
WHERE burst_size < 1 OR file_name NOT IN (SELECT file_name FROM rank_file_lines)
