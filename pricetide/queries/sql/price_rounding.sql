-- printf rounds a double by its exact value, and halves to even.
SELECT order_id, count(*) AS lines, count(*) FILTER (cents / 100 <> product_price) AS rounded_lines,
       try_cast(sum(cents::HUGEINT * order_quantity) AS BIGINT) AS billed_cents
FROM (SELECT *, replace(printf('%.2f', product_price), '.', '')::BIGINT AS cents
      FROM priced_lines WHERE abs(product_price) <= 1e9)
GROUP BY order_id
