-- uses: quantile_trim
WITH bins AS (
    SELECT bin, bin * ((hi - lo) / 50) + lo AS bin_lower,
           if(bin = 49, hi, (bin + 1) * ((hi - lo) / 50) + lo) AS bin_upper
    FROM range(50) AS numbers(bin), (
        SELECT if(min(amount) = max(amount), 0.5, 0) AS margin,
               min(amount)::DOUBLE - margin AS lo, max(amount)::DOUBLE + margin AS hi
        FROM quantile_trim
    )
    WHERE lo IS NOT NULL
)
SELECT bins.*, count(amount) AS n
FROM bins
LEFT JOIN quantile_trim ON amount::DOUBLE >= bin_lower AND (amount::DOUBLE < bin_upper OR bin = 49)
GROUP BY ALL
