SELECT * FROM replayed_sales
