-- Orders as they stood at 2018-06-30 23:59:59.
WITH u AS (
    SELECT DISTINCT * FROM order_updates WHERE changed_at <= TIMESTAMP '2018-06-30 23:59:59'
), w AS (
    SELECT * FROM u
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT coalesce(w.order_id, o.order_id) AS order_id,
    CASE WHEN w.update_id IS NOT NULL THEN w.customer_id ELSE o.customer_id END AS customer_id,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_status ELSE o.order_status END AS order_status,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_purchase_timestamp ELSE o.order_purchase_timestamp END AS order_purchase_timestamp,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_approved_at ELSE o.order_approved_at END AS order_approved_at,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_delivered_carrier_date ELSE o.order_delivered_carrier_date END AS order_delivered_carrier_date,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_delivered_customer_date ELSE o.order_delivered_customer_date END AS order_delivered_customer_date,
    CASE WHEN w.update_id IS NOT NULL THEN w.order_estimated_delivery_date ELSE o.order_estimated_delivery_date END AS order_estimated_delivery_date,
    w.update_id AS last_update_id
FROM shop_orders o
FULL OUTER JOIN w ON w.order_id = o.order_id
