-- A business tag (338) and its value tags, by level then id.
SELECT id, name, rule, level
FROM tag_catalog
WHERE id = 338 OR pid = 338
ORDER BY level, id
