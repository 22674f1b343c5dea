-- Each valid sale message once.
SELECT msg_id, publish_ts, doc ->> 'customer_id' AS customer_id, doc ->> 'product_id' AS product_id,
       try_cast(doc ->> 'product_price' AS DOUBLE) AS product_price,
       try_cast(doc ->> 'order_quantity' AS BIGINT) AS order_quantity
FROM sale_documents
WHERE len([k FOR k IN json_keys(doc) IF k IN ('customer_id', 'product_id', 'product_price', 'order_quantity')]) = 4
  AND json_type(doc, '$.customer_id') = 'VARCHAR' AND customer_id <> ''
  AND json_type(doc, '$.product_id') = 'VARCHAR' AND product_id <> ''
  AND json_type(doc, '$.product_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(product_price)
  AND json_type(doc, '$.order_quantity') IN ('BIGINT', 'UBIGINT') AND order_quantity IS NOT NULL
