-- One row per partner and tag that it carries, with the tag's label.
SELECT p.*,
       CASE WHEN json_valid(t.name) THEN coalesce(t.name ->> 'en_US', t.name ->> 'en_AU') END AS tag
FROM partners p
JOIN (FROM lookups WHERE kind = 'tag') t ON list_contains(p.tag_codes, t.code)
