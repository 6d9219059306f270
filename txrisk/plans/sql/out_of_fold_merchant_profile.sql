WITH folded AS (
    SELECT *,
           floor(('0x' || md5('42:split:' || transaction_id)[:13])::BIGINT / 2 ** 52 * 5)::INTEGER
               AS fold_no
    FROM ${cleaned_history}
), peers AS (
    SELECT merchant_id, target AS fold_no, count(*) AS peers, avg(is_fraud) AS merchant_fraud_rate,
           avg(amount) AS merchant_avg_amount
    FROM folded JOIN range(5) AS folds (target) ON fold_no <> target
    WHERE fold_no < 4
    GROUP BY merchant_id, target
)
SELECT transaction_id, merchant_id, folded.fold_no, coalesce(peers.peers, 0) AS peer_count,
       merchant_fraud_rate, merchant_avg_amount
FROM folded LEFT JOIN peers USING (merchant_id, fold_no)
