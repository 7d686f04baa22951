-- Members whose gender equals a child rule of business tag 318 exactly as text.
SELECT m.id AS uid, c.id AS tag_id
FROM members m
JOIN tag_catalog c ON c.pid = 318 AND m.gender = c.rule
