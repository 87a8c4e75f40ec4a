-- Each work once per field column, null values included.
SELECT item_key, item_type, column_name, value
FROM ({{works}})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    title, abstract_note, publication_title, type, publisher, medium, number, volume, issue, pages,
    date, place, archive_location, language, doi, isbn, url, access_date, library_catalog, extra
))
