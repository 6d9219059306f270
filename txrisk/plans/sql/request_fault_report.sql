SELECT caller, feature, count(*) AS request_count,
       count(*) FILTER (NOT is_object) AS malformed_count,
       count(*) FILTER (is_absent) AS absent_count, count(*) FILTER (is_invalid) AS invalid_count
FROM ${request_fields}
GROUP BY caller, feature
