-- uses: dated_merchant_metrics
SELECT * EXCLUDE (lag) FROM dated_merchant_metrics WHERE lag = 0
