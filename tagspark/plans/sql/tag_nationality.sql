-- Members whose nationality equals a child rule of business tag 332 exactly as text.
SELECT m.id AS uid, c.id AS tag_id
FROM members m
JOIN tag_catalog c ON c.pid = 332 AND m.nationality = c.rule
