-- BUY where the latest fare is at most :ratio times the median of the :days days before it.
-- A null :route or :depart selects all.
--
-- No task receives all fares or all prices of an itinerary. Prices are counted in buckets that are
-- 0.2% wide, running counts over the buckets find those that hold the middle of the history, and
-- only those are opened.
WITH counts AS (
  FROM IDENTIFIER(:fares)
  |> WHERE route = coalesce(:route, route)
       AND depart_date = coalesce(:depart, depart_date)
       AND snapshot_date IS NOT NULL
  |> AGGREGATE count(price) AS n GROUP BY route, depart_date, snapshot_date, price
  |> EXTEND coalesce(floor(signum(price) * log1p(abs(price)) / 0.002), 0) AS bucket
),
middle_buckets AS (
  FROM counts
  |> AGGREGATE sum(n) AS n, min(price) AS lowest GROUP BY route, depart_date, snapshot_date, bucket
  |> EXTEND max(snapshot_date) OVER (PARTITION BY route, depart_date) AS latest_snapshot
  |> EXTEND datediff(latest_snapshot, snapshot_date) AS age
  |> WHERE age <= :days
  |> AGGREGATE sum(if(age > 0, n, 0)) AS in_bucket, min(lowest) FILTER (WHERE age = 0) AS offer
     GROUP BY route, depart_date, latest_snapshot, bucket
  |> EXTEND sum(in_bucket) OVER (PARTITION BY route, depart_date ORDER BY bucket) AS up_to,
            sum(in_bucket) OVER (PARTITION BY route, depart_date) AS total,
            min(offer) OVER (PARTITION BY route, depart_date) AS latest_price
  |> WHERE total / 2 BETWEEN up_to - in_bucket AND up_to
)
FROM middle_buckets JOIN counts USING (route, depart_date, bucket)
|> SET n = if(datediff(latest_snapshot, snapshot_date) BETWEEN 1 AND :days, n, 0)
|> EXTEND up_to - in_bucket
          + sum(n) OVER (PARTITION BY route, depart_date, bucket ORDER BY price) AS so_far
|> AGGREGATE (min(price) FILTER (WHERE n > 0 AND 2 * so_far >= total)
              + min(price) FILTER (WHERE 2 * so_far > total)) / 2 AS middle
   GROUP BY route, depart_date, latest_snapshot, latest_price
|> EXTEND round(round(middle, 9), 2) AS median_30d,
          if(latest_price <= :ratio * middle, 'BUY', 'WAIT') AS recommendation
|> DROP middle
