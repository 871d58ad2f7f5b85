WITH ranges AS (
    SELECT survived, count(*) AS m, if(min(age) = max(age), 0.5, 0) AS pad,
        20 AS k,
        min(age) - pad AS low, max(age) + pad AS high, (high - low) / k AS width
    FROM passengers_train
    WHERE age IS NOT NULL
    GROUP BY survived
), bins AS (
    SELECT *, low + bin * width AS lo, if(bin = k - 1, high, low + (bin + 1) * width) AS hi
    FROM (SELECT *, unnest(range(k))::INT AS bin FROM ranges)
)
SELECT b.survived, bin, lo, hi, count(age) AS n
FROM bins b LEFT JOIN passengers_train p ON p.survived = b.survived AND age >= lo AND (age < hi OR bin = k - 1)
GROUP BY b.survived, bin, lo, hi
