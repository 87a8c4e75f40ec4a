-- The distinct records of api_collections whose payload is one whole JSON object.
SELECT DISTINCT * REPLACE (TRY_CAST(payload AS JSON) AS payload)
FROM api_collections
WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
