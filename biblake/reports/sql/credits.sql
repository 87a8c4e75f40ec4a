-- Each work once per distinct non-empty creator.
SELECT *, count(*) OVER (PARTITION BY item_key) AS team_size
FROM (SELECT *, unnest(list_distinct(creators)) AS creator FROM ({{dated_works}}))
WHERE creator <> ''
