-- Members whose job equals a child rule of business tag 321 exactly as text.
SELECT m.id AS uid, c.id AS tag_id
FROM members m
JOIN tag_catalog c ON c.pid = 321 AND m.job = c.rule
