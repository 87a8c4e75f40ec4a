WITH given AS (
    SELECT record_id,
           item_key,
           max(text) FILTER (member = 'url') AS own_url,
           max(text) FILTER (member = 'DOI') AS doi,
           string_split(max(text) FILTER (member = 'extra'), chr(10)) AS lines
    FROM ({{readable_items}}) LEFT JOIN ({{item_members}}) USING (record_id)
    GROUP BY record_id, item_key
),
found AS (
    SELECT *,
           ':[\t-\r\x{85}\p{Z}]+([^\t-\r\x{85}\p{Z}]+)' AS value,
           list_filter([regexp_extract(line, '(?i)^pmid' || value, 1) FOR line IN lines],
                       lambda id: id <> '')[-1] AS pmid,
           list_filter([regexp_extract(line, '(?i)^pmcid' || value, 1) FOR line IN lines],
                       lambda id: id <> '')[-1] AS pmcid
    FROM given
)
SELECT record_id, item_key, pmid, pmcid, doi,
       CASE WHEN own_url IS NOT NULL THEN 'url'
            WHEN pmcid IS NOT NULL THEN 'pmcid'
            WHEN doi IS NOT NULL THEN 'doi'
            WHEN pmid IS NOT NULL THEN 'pmid' END AS url_source,
       CASE WHEN url_source = 'url' THEN own_url
            WHEN starts_with(coalesce(pmcid, doi, pmid), 'http') THEN coalesce(pmcid, doi, pmid)
            WHEN url_source = 'pmcid' THEN 'https://www.ncbi.nlm.nih.gov/pmc/articles/' || pmcid || '/'
            WHEN url_source = 'doi' THEN 'https://doi.org/' || doi
            ELSE 'https://www.ncbi.nlm.nih.gov/pubmed/' || pmid END AS url
FROM found
