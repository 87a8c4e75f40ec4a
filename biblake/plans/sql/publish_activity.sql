SELECT synced, library_name AS library, action, item_key AS key, version_from, version_to
FROM ({{key_events}}) LEFT JOIN stored_libraries USING (user_or_group_prefix)
