-- One row per distinct request and feature. DuckDB also accepts NaN, infinities and trailing
-- commas as JSON, so those are ruled out on the text that lies outside strings.
WITH requests AS (
    SELECT *, coalesce(
        json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
        ), false) AS is_object
    FROM (SELECT DISTINCT * FROM scoring_requests)
), members AS (
    SELECT request_id, member.key AS feature, arg_max(member.value::VARCHAR, member.id) AS text
    FROM (SELECT request_id, if(is_object, payload, '{}') AS body FROM requests),
         json_each(body) AS member
    GROUP BY ALL
), numbers AS (
    SELECT request_id, feature, true AS is_present,
           CASE WHEN regexp_full_match(text::JSON ->> '$', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN try_cast(text::JSON ->> '$' AS DOUBLE) END AS number
    FROM members
)
SELECT request_id, received_at, caller, feature, feature_no, is_object,
       is_object AND is_present IS NULL AS is_absent,
       coalesce(is_present, false) AND NOT coalesce(isfinite(number), false) AS is_invalid,
       coalesce(number, 0) AS value
FROM (FROM requests, ${feature_names}) LEFT JOIN numbers USING (request_id, feature)
