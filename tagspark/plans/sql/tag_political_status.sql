-- Members whose politicalface equals a child rule of business tag 328 exactly as text.
SELECT m.id AS uid, c.id AS tag_id
FROM members m
JOIN tag_catalog c ON c.pid = 328 AND m.politicalface = c.rule
