SELECT * FROM live_sales
