-- uses: admitted_trips
WITH moves AS (
    SELECT unnest([start_station_id, end_station_id]) AS station_id,
        unnest([start_time, stop_time]) AS t, unnest([-1, 1]) AS change
    FROM admitted_trips
), balances AS (
    SELECT *, t::DATE AS flow_date,
        (sum(change) OVER (PARTITION BY station_id, t::DATE ORDER BY t))::BIGINT AS balance
    FROM moves
    WHERE station_id IS NOT NULL AND t IS NOT NULL
)
SELECT station_id, flow_date, count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals, arrivals - departures AS net_flow,
    least(min(balance), 0) AS min_balance, greatest(max(balance), 0) AS max_balance
FROM balances
GROUP BY station_id, flow_date
