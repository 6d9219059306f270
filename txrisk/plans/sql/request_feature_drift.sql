WITH baseline AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
           count(*) OVER (PARTITION BY feature) AS total
    FROM ${record_values}
), edges AS (
    SELECT feature, avg(value) AS baseline_mean,
           list(DISTINCT value) FILTER (place IN [(k * total + 9) // 10 FOR k IN range(1, 10)])
               AS cuts
    FROM baseline
    GROUP BY feature
), live AS (
    SELECT received_at::DATE AS request_date, feature, vector[feature_no + 1] AS value
    FROM ${checked_requests}, ${feature_names}
    WHERE is_accepted
), expected AS (
    SELECT feature, len([cut FOR cut IN cuts IF cut < value]) AS bin, count(*) / max(total) AS part
    FROM baseline JOIN edges USING (feature)
    GROUP BY ALL
), actual AS (
    SELECT request_date, feature, len([cut FOR cut IN cuts IF cut < value]) AS bin, count(*) AS hits
    FROM live JOIN edges USING (feature)
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(len(cuts) + 1)) AS bin
    FROM (
        SELECT request_date, feature, count(*) AS request_count, avg(value) AS live_mean
        FROM live GROUP BY ALL
    ) JOIN edges USING (feature)
), shares AS (
    SELECT *, greatest(coalesce(hits, 0) / request_count, 0.0001) AS a,
           greatest(coalesce(part, 0), 0.0001) AS b
    FROM bins
    LEFT JOIN actual USING (request_date, feature, bin)
    LEFT JOIN expected USING (feature, bin)
)
SELECT request_date, feature, request_count, baseline_mean, live_mean,
       sum((a - b) * ln(a / b)) AS stability_index
FROM shares
GROUP BY ALL
