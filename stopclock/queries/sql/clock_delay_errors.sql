-- uses: report_service_day_delays
SELECT service_date, count(*) AS reports,
       count(*) FILTER (actual_delay_seconds <> delay_seconds) AS wrong_delays,
       count(*) FILTER (actual_delay_seconds > 300 AND delay_seconds <= 300) AS wrongly_late,
       count(*) FILTER (actual_delay_seconds <= 300 AND delay_seconds > 300) AS wrongly_not_late
FROM report_service_day_delays
GROUP BY service_date
