WITH models AS ${newest_model},
inputs AS (FROM ${checked_requests} WHERE is_accepted),
paths AS ${tree_paths},
flagged AS (SELECT id FROM paths GROUP BY id HAVING sum(leaf_output) > 0),
credits AS (SELECT id, credited_feature AS feature, sum(credit) AS total FROM paths GROUP BY ALL),
contributions AS (
    SELECT id, feature, round(coalesce(total, 0), 9) AS contribution
    FROM (FROM flagged, ${feature_names}) LEFT JOIN credits USING (id, feature)
)
SELECT id AS request_id,
       row_number() OVER (PARTITION BY id ORDER BY contribution DESC, feature)::INTEGER
           AS reason_rank,
       feature, contribution
FROM contributions
QUALIFY reason_rank <= 3
