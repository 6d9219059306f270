WITH models AS (FROM saved_models),
ranked AS (SELECT struct_pack(model_id, model_kind) AS curve, * FROM ${labelled_scores})
SELECT unnest(curve), * EXCLUDE (curve) FROM ${curve_areas}
