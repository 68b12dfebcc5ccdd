SELECT entry_id, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM stg_entries
WHERE entry_id IS NOT NULL
GROUP BY entry_id
HAVING COUNT(*) > 1
