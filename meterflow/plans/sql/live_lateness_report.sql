-- Per UTC event hour: events, events delayed over 600 s, largest delay.
SELECT date_trunc('hour', event_ts) AS event_hour, count(*) AS nb_rows,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 600000000) AS nb_late,
       max((epoch_us(received_ts) - epoch_us(event_ts)) / 1e6) AS max_delay_s
FROM live_readings GROUP BY 1
