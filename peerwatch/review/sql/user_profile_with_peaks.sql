-- uses: dated_user_profiles
SELECT * EXCLUDE (lag) REPLACE (total_amount::DOUBLE AS total_amount)
FROM dated_user_profiles
WHERE lag = 0
