-- uses: delivered_trips
SELECT sha256(member) AS user_type_sk, member AS user_type,
    if(bool_and(is_delta), 'inserted', 'kept') AS action
FROM delivered_trips
WHERE dup_rank = 1
GROUP BY member
