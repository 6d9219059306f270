-- One row per labelled record, release in `models` and kind of model.
SELECT *, round(probability, 9) AS cutoff
FROM ${record_scores} UNPIVOT (probability FOR model_kind IN (lr, gbt))
WHERE is_fraud IN (0, 1)
