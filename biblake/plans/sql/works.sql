-- The items that describe a publication and are not in the trash.
SELECT * FROM stored_items WHERE NOT deleted AND item_type NOT IN ('attachment', 'note')
