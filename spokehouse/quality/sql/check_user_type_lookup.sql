-- uses: admitted_trips, dim_user_type
WITH spellings AS (
    SELECT user_type AS raw_user_type, count(*) AS trips, member,
        ifnull(upper(user_type), 'UNKNOWN') AS lookup_value
    FROM admitted_trips
    GROUP BY ALL
)
SELECT spellings.*, user_type IS NOT NULL AS "matched", ifnull(user_type, 'UNKNOWN') AS assigned,
    assigned = 'UNKNOWN' AND member <> 'UNKNOWN' AS is_lost
FROM spellings LEFT JOIN dim_user_type ON user_type = lookup_value
