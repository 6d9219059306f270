SELECT record_id, ('0x' || md5('42:split:' || record_id)[:13])::BIGINT / 2 ** 52 AS draw,
       if(draw < 0.8, 'train', 'test') AS split_name
FROM feature_records
