-- The average fare of one route and departure range, by booking band, shortest lead first.
SELECT CASE WHEN lead_time_days <= 7 THEN '00–07'
            WHEN lead_time_days <= 14 THEN '08–14'
            WHEN lead_time_days <= 21 THEN '15–21'
            WHEN lead_time_days <= 28 THEN '22–28'
            WHEN lead_time_days <= 42 THEN '29–42'
            WHEN lead_time_days <= 60 THEN '43–60'
            ELSE '61+' END AS lead_band,
       count(*) AS n,
       round(round(avg(price), 9), 2) AS avg_price
FROM IDENTIFIER(:fares)
WHERE route = :route AND depart_date BETWEEN :depart_from AND :depart_to
GROUP BY lead_band
ORDER BY lead_band
