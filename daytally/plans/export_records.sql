-- The lines of the four exports with their verdicts, and the good ones as typed rows.
WITH export_lines AS NOT MATERIALIZED (
    SELECT 'order_item_lines' AS source, line_no, line FROM order_item_lines
    UNION ALL SELECT 'register_ref_lines', line_no, line FROM register_ref_lines
    UNION ALL SELECT 'user_lines', line_no, line FROM user_lines
    UNION ALL SELECT 'user_profile_lines', line_no, line FROM user_profile_lines
),
export_fields AS NOT MATERIALIZED (
    SELECT
        *,
        [
            CASE WHEN piece <> '\N' THEN regexp_replace(piece, '(?s)\\(.)', '\1', 'g') END
            FOR piece IN regexp_extract_all(',' || line, '(?s),((?:\\.|[^,])*)', 1)
        ] AS fields
    FROM export_lines
),
export_values AS NOT MATERIALIZED (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN try_cast(trim(f) AS BIGINT) END
            FOR f IN fields
        ] AS numbers,
        [
            CASE WHEN regexp_matches(f, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( |$)') AND f >= '0001'
            THEN try_cast(f[:10] AS DATE) END
            FOR f IN fields
        ] AS dates
    FROM export_fields
),
item_records AS (
    SELECT
        source, line_no, line, fields,
        numbers[1] AS id, numbers[2] AS order_id, numbers[3] AS buyer_id, numbers[4] AS shop_id,
        numbers[8] AS fee, try_cast(numbers[16] AS INT) AS quantity,
        try_cast(numbers[18] AS INT) AS status, dates[22] AS created_on,
        CASE
            WHEN len(fields) < 22 THEN 'short_line'
            WHEN list_count([id, order_id, fee, quantity, status]) < 5 THEN 'bad_number'
            WHEN created_on IS NULL THEN 'bad_date'
        END AS reason
    FROM export_values
    WHERE source = 'order_item_lines'
),
invitation_records AS (
    SELECT
        source, line_no, line,
        try_cast(numbers[10] AS INT) AS status, try_cast(numbers[11] AS INT) AS ref_type,
        dates[14] AS created_on,
        CASE
            WHEN len(fields) < 14 THEN 'short_line'
            WHEN status IS NULL OR ref_type IS NULL THEN 'bad_number'
            WHEN created_on IS NULL THEN 'bad_date'
        END AS reason
    FROM export_values
    WHERE source = 'register_ref_lines'
),
user_records AS (
    SELECT
        source, line_no, line,
        numbers[1] AS id, try_cast(numbers[7] AS INT) AS status, dates[8] AS created_on,
        CASE
            WHEN len(fields) < 8 THEN 'short_line'
            WHEN id IS NULL OR status IS NULL THEN 'bad_number'
            WHEN created_on IS NULL THEN 'bad_date'
        END AS reason
    FROM export_values
    WHERE source = 'user_lines'
),
profile_records AS (
    SELECT
        source, line_no, line,
        numbers[1] AS id, numbers[2] AS user_id, try_cast(numbers[15] AS INT) AS channel_code,
        CASE
            WHEN len(fields) < 15 THEN 'short_line'
            WHEN id IS NULL OR user_id IS NULL OR channel_code IS NULL THEN 'bad_number'
        END AS reason
    FROM export_values
    WHERE source = 'user_profile_lines'
),
good_items AS (
    SELECT *, status NOT IN (0, -6, -7) AS paid FROM item_records WHERE reason IS NULL
),
good_invitations AS (SELECT * FROM invitation_records WHERE reason IS NULL),
active_users AS (SELECT * FROM user_records WHERE reason IS NULL AND status = 1),
good_profiles AS (
    SELECT
        *,
        CASE WHEN channel_code IN (1, 2) THEN 0 WHEN channel_code IN (3, 4) THEN 1 END AS channel
    FROM profile_records
    WHERE reason IS NULL
),
user_pairs AS (
    SELECT created_on, channel
    FROM active_users
    JOIN good_profiles ON good_profiles.user_id = active_users.id
    WHERE channel IS NOT NULL
)
