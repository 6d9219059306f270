-- The history together with the feed's new payments.
SELECT *, false AS is_new FROM ${cleaned_history}
UNION ALL BY NAME
SELECT * FROM ${cleaned_feed} WHERE is_new
