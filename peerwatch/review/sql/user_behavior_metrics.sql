-- uses: dated_user_metrics
SELECT * EXCLUDE (lag) FROM dated_user_metrics WHERE lag = 0
