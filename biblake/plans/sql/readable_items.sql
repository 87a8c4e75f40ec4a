-- The distinct records of api_items whose payload is one whole JSON object.
SELECT DISTINCT * REPLACE (TRY_CAST(payload AS JSON) AS payload)
FROM api_items
WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
