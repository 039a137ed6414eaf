-- Each incoming line with every row of its order that came in time.
SELECT line.arrival_id AS item_arrival_id, line.order_id, line.product_category,
    head.arrival_id AS order_arrival_id, head.customer_id,
    epoch_us(line.received_at) - epoch_us(head.received_at) AS delay_micros
FROM incoming_order_items AS line
LEFT JOIN incoming_orders AS head
    ON line.order_id = head.order_id
    AND line.received_at >= head.received_at - INTERVAL 1 HOUR
    AND line.received_at <= head.received_at + INTERVAL 24 HOURS
