-- Every version of the orders dated in the month.
SELECT * FROM raw_sales WHERE strftime(sale_date, '%Y%m') = '202607'
