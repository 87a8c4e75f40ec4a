-- The item keys that each pull lists as changed.
SELECT pull_id, object_key AS item_key FROM ({{listed_changes}}) WHERE change_kind = 'item'
