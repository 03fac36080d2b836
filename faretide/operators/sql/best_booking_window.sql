-- Each route's lead time with the lowest mean fare; ties go to more fares, then less lead.
FROM IDENTIFIER(:fares)
|> AGGREGATE avg(price) AS mean_price, count(*) AS n GROUP BY route, lead_time_days
|> EXTEND row_number() OVER (
     PARTITION BY route ORDER BY mean_price NULLS LAST, n DESC, lead_time_days NULLS LAST
   ) AS place
|> WHERE place = 1
|> SELECT route,
          lead_time_days AS best_lead_time_days,
          round(round(mean_price, 9), 2) AS best_avg_price,
          n
|> ORDER BY route NULLS LAST
