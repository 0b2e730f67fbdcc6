"""DuckDB statements of what the catalog and load-log jobs return."""

from __future__ import annotations

_HISTORY = """
history AS (
  SELECT file_name,
         CAST(count(*) AS BIGINT) AS attempts,
         CAST(count_if(status = 'success') AS BIGINT) AS successes,
         CAST(count_if(status = 'failed') AS BIGINT) AS failures,
         arg_max(status, started_at) AS last_status,
         max(started_at) AS last_attempt_at,
         max(CASE WHEN status = 'success' THEN started_at END) AS last_success_at
  FROM load_log GROUP BY file_name
)"""

FILE_LOAD_STATUS = f"""
WITH {_HISTORY}
SELECT c.file_name, coalesce(h.attempts, 0) AS attempts, coalesce(h.successes, 0) AS successes,
       coalesce(h.failures, 0) AS failures, h.last_status, h.last_success_at
FROM file_catalog c LEFT JOIN history h USING (file_name)
"""

PENDING_FILES = f"""
WITH {_HISTORY}
SELECT * FROM (
  SELECT c.file_name, c.cab_type, c.data_month,
         CASE WHEN h.attempts IS NULL THEN 'never_tried'
              WHEN h.successes = 0 AND h.last_status = 'failed' THEN 'failed'
              WHEN h.successes = 0 AND h.last_status = 'running' THEN 'interrupted'
              WHEN h.successes > 0 AND c.published_at > h.last_success_at THEN 'republished'
         END AS reason,
         h.last_attempt_at
  FROM file_catalog c LEFT JOIN history h USING (file_name)
) WHERE reason IS NOT NULL
"""

LOAD_RECONCILIATION = """
SELECT l.load_id, l.file_name, l.status, CAST(count(t._row_index) AS BIGINT) AS rows_inserted,
       (l.status = 'success' AND count(t._row_index) = 0)
         OR (l.status <> 'success' AND count(t._row_index) > 0) AS suspect
FROM load_log l
LEFT JOIN trip_store t
  ON t._source_file = l.file_name AND t._etl_timestamp >= l.started_at
 AND (l.finished_at IS NULL OR t._etl_timestamp <= l.finished_at)
GROUP BY l.load_id, l.file_name, l.status
"""

LOAD_LATENCY = """
SELECT c.file_name, c.cab_type, c.data_month, c.published_at, f.first_loaded_at,
       (epoch_us(f.first_loaded_at) - epoch_us(c.published_at)) / 3600000000.0 AS hours_to_load
FROM file_catalog c
LEFT JOIN (SELECT l.file_name, min(l.finished_at) AS first_loaded_at
           FROM load_log l JOIN file_catalog p ON p.file_name = l.file_name AND l.started_at >= p.published_at
           WHERE l.status = 'success' GROUP BY l.file_name) f USING (file_name)
"""
