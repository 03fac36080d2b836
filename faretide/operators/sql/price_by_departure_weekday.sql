-- Each route's average fare per departure weekday.
FROM IDENTIFIER(:fares)
|> AGGREGATE round(round(avg(price), 9), 2) AS avg_price, count(*) AS n
   GROUP BY route, dayname(depart_date) AS depart_dow
|> ORDER BY route NULLS LAST, depart_dow NULLS LAST
