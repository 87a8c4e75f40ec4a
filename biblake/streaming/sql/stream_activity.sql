SELECT activity.*, library_name
FROM ({{key_events}}) activity LEFT JOIN stored_libraries USING (user_or_group_prefix)
