WITH open_lines AS (
    SELECT line_no FROM user_profile_lines WHERE (length(line) - length(rtrim(line, '\'))) % 2 = 1
),
grouped AS (
    SELECT
        *,
        max(line_no) FILTER (line_no - 1 NOT IN (FROM open_lines)) OVER (ORDER BY line_no)
            AS first_line_no
    FROM user_profile_lines
),
records AS (
    SELECT first_line_no, count(*) AS line_count, string_agg(line, chr(10) ORDER BY line_no) AS text
    FROM grouped
    GROUP BY first_line_no
),
decoded AS (
    SELECT
        *,
        [
            CASE WHEN piece <> '\N' THEN regexp_replace(piece, '(?s)\\(.)', '\1', 'g') END
            FOR piece IN regexp_extract_all(',' || text, '(?s),((?:\\.|[^,])*)', 1)
        ] AS fields
    FROM records
)
SELECT
    first_line_no,
    line_count::INT AS line_count,
    len(fields)::INT AS field_count,
    try_cast(regexp_extract(fields[2], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id,
    try_cast(regexp_extract(fields[15], '^ *([+-]?[0-9]+) *$', 1) AS INT) AS channel,
    fields[13] AS bio
FROM decoded
