SELECT
    active_users.line_no AS user_line_no,
    good_profiles.line_no AS profile_line_no,
    user_id,
    created_on,
    channel_code,
    channel
FROM active_users
JOIN good_profiles ON user_id = active_users.id
