-- The distinct records of api_listings whose payload is one whole JSON object.
SELECT DISTINCT * REPLACE (TRY_CAST(payload AS JSON) AS payload)
FROM api_listings
WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
