WITH models AS ${newest_model},
ranked AS (SELECT model_kind AS curve, * FROM ${labelled_scores})
SELECT curve AS model_kind, flagged_count, * EXCLUDE (curve, flagged_count) FROM ${curve_points}
