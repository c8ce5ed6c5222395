-- uses: dated_merchant_profiles
SELECT * EXCLUDE (lag) REPLACE (turnover::DOUBLE AS turnover)
FROM dated_merchant_profiles
WHERE lag = 0
