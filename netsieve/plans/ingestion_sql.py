"""DuckDB SQL equivalent of the ``ingestion`` job that does not parse YAML."""

MATCH_HOST_DOCUMENTS = """
WITH expected AS (
    SELECT DISTINCT 'yml/' || host || '/' || host || '_' || section || '.yml' AS file_path, *
    FROM (SELECT host, unnest(conf_sections) AS section FROM inventory_hosts)
    WHERE section IS NOT NULL
)
SELECT file_path, host, section,
    CASE WHEN host IS NULL THEN 'unclaimed' WHEN f.file_path IS NULL THEN 'missing'
        WHEN coalesce(text, '') = '' THEN 'empty' ELSE 'found' END AS status
FROM expected FULL JOIN intent_files f USING (file_path)
WHERE host IS NOT NULL
    OR file_path NOT IN (SELECT 'yml/' || host || '/' || host || '.yml' FROM inventory_hosts)
"""
