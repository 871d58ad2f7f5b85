WITH ranges AS (
    SELECT pclass, count(*) AS m, if(min(fare) = max(fare), 0.5, 0) AS pad,
        2 * (quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25)) / pow(m, 1 / 3) AS h,
        least(50, if(h = 0, floor(sqrt(m)), ceil((max(fare) - min(fare)) / h)))::INT AS k,
        min(fare) - pad AS low, max(fare) + pad AS high, (high - low) / k AS width
    FROM passengers_train
    WHERE fare IS NOT NULL
    GROUP BY pclass
), bins AS (
    SELECT *, low + bin * width AS lo, if(bin = k - 1, high, low + (bin + 1) * width) AS hi
    FROM (SELECT *, unnest(range(k))::INT AS bin FROM ranges)
)
SELECT b.pclass, bin, lo, hi, count(fare) AS n, count(fare) / any_value(m * width) AS density
FROM bins b LEFT JOIN passengers_train p ON p.pclass = b.pclass AND fare >= lo AND (fare < hi OR bin = k - 1)
GROUP BY b.pclass, bin, lo, hi
