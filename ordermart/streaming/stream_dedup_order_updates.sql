-- Each change record exactly once.
SELECT DISTINCT * FROM order_updates
