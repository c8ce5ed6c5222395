-- uses: user_profile_with_peaks
SELECT * EXCLUDE (max_daily_tx_count, max_daily_amount) FROM user_profile_with_peaks
