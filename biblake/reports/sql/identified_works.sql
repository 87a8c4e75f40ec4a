-- The works with their cleaned DOI, PMID and PMCID, each null if absent.
SELECT * EXCLUDE (lines, value),
       nullif(regexp_extract(
           translate(doi, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '10\.[^ \t-\r]*'
       ), '') AS clean_doi,
       list_filter([regexp_extract(line, '(?i)^pmid' || value, 1) FOR line IN lines],
                   lambda id: id <> '')[-1] AS pmid,
       list_filter([regexp_extract(line, '(?i)^pmcid' || value, 1) FOR line IN lines],
                   lambda id: id <> '')[-1] AS pmcid
FROM (
    SELECT *,
           string_split(extra, chr(10)) AS lines,
           ':[\t-\r\x{85}\p{Z}]+([^\t-\r\x{85}\p{Z}]+)' AS value
    FROM ({{works}})
)
