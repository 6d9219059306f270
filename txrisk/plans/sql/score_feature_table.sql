WITH models AS ${newest_model}
SELECT record_id, is_fraud, lr AS lr_probability, (lr > 0.5)::INTEGER AS lr_prediction,
       gbt AS gbt_probability, (gbt > 0.5)::INTEGER AS gbt_prediction
FROM ${record_scores}
