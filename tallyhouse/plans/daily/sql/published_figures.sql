-- The last four columns of a report. printf rounds a double's exact value; round() does not.
printf('%.6f', today)::DOUBLE AS today_rate_usd,
printf('%.6f', yesterday)::DOUBLE AS yesterday_rate_usd,
printf('%.4f', pct_change)::DOUBLE AS pct_change,
significant
