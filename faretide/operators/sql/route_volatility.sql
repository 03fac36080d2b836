-- The :k routes whose daily average fare varies most.
FROM IDENTIFIER(:fares)
|> AGGREGATE avg(price) AS daily GROUP BY route, search_date
|> AGGREGATE count(*) AS days,
             round(round(avg(daily), 9), 2) AS avg_price,
             round(round(stddev_samp(daily), 9), 2) AS stdev
   GROUP BY route
|> ORDER BY stdev DESC NULLS FIRST, route NULLS LAST
|> LIMIT :k
