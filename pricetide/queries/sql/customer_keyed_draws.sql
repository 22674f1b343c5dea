SELECT customer_id,
       ('0x' || md5('bucket|' || customer_id)[:8])::BIGINT % 101 AS bucket,
       1 + ('0x' || md5('quantity|' || customer_id)[:8])::BIGINT % 5 AS quantity,
       (1000 + ('0x' || md5('amount|' || customer_id)[:8])::BIGINT % 9001) / 100 AS amount
FROM customer_master
