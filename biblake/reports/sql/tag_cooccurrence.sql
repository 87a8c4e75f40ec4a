WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag_kind, tag) AS total FROM ({{tag_uses}}))
SELECT manual.tag,
       automatic.tag AS automatic_tag,
       count(*) AS works,
       manual.total AS tag_works,
       automatic.total AS automatic_works,
       count(*) * (SELECT count(*) FROM ({{works}})) / (manual.total * automatic.total) AS lift
FROM uses manual JOIN uses automatic USING (item_key)
WHERE manual.tag_kind = 'manual' AND automatic.tag_kind = 'automatic'
GROUP BY manual.tag, automatic.tag, manual.total, automatic.total
HAVING count(*) >= 2
