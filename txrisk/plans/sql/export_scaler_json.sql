SELECT feature, feature_no, avg(value) AS mean_value,
       if(min(value) = max(value), 0, stddev_samp(value)) AS std_value
FROM ${record_values}
GROUP BY feature, feature_no
