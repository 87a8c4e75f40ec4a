WITH RECURSIVE named AS MATERIALIZED (
    UNPIVOT (SELECT item_key, clean_doi, pmid, pmcid FROM ({{identified_works}}))
    ON clean_doi, pmid, pmcid INTO NAME kind VALUE identifier
),
links AS MATERIALIZED (
    SELECT DISTINCT a.item_key, b.item_key AS other FROM named a JOIN named b USING (kind, identifier)
),
reached AS (
    SELECT item_key, item_key AS origin FROM ({{works}})
    UNION
    SELECT other, origin FROM reached JOIN links USING (item_key) WHERE origin < other
),
labels AS (SELECT item_key, min(origin) AS publication_key FROM reached GROUP BY ALL)
SELECT item_key, user_or_group_prefix, publication_key,
       count(*) OVER (PARTITION BY publication_key) AS copies,
       count(DISTINCT user_or_group_prefix) OVER (PARTITION BY publication_key) AS libraries
FROM labels JOIN stored_items USING (item_key)
