-- The works with the year that their free-text date names, if any.
SELECT *,
       [run FOR run IN regexp_extract_all(date, '[0-9]+')
        IF length(run) = 4 AND run BETWEEN '1000' AND '2099'][1]::INT AS year
FROM ({{works}})
