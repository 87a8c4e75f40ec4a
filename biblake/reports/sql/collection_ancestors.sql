-- Every parent key met on the way up from a collection within its library; null for a root's.
WITH RECURSIVE above AS (
    SELECT user_or_group_prefix, collection_key, parent_collection AS ancestor FROM stored_collections
    UNION
    SELECT above.user_or_group_prefix, above.collection_key, step.parent_collection
    FROM above
    JOIN stored_collections step
      ON step.user_or_group_prefix = above.user_or_group_prefix AND step.collection_key = ancestor
)
SELECT * FROM above
