-- Version-log names classified, with a numeric sort key and the latest version marked.
WITH v AS (
  SELECT version, created_at, regexp_full_match(version, '[0-9]{4}-[0-9]{2}-[0-9]{2}(-[0-9]+)?') AS is_version
  FROM snapshot_log),
k AS (
  SELECT *, CASE WHEN is_version THEN [substr(version, 1, 4)::BIGINT, substr(version, 6, 2)::BIGINT,
              substr(version, 9, 2)::BIGINT, coalesce(nullif(substr(version, 12), '')::BIGINT, 0)] END AS sort_key
  FROM v),
best AS (SELECT max(struct_pack(k := sort_key, c := created_at)) AS b FROM k WHERE is_version)
SELECT version, created_at, is_version, sort_key,
       coalesce(is_version AND sort_key = (SELECT b.k FROM best) AND created_at = (SELECT b.c FROM best), false)
         AS is_latest
FROM k
