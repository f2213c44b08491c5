-- Lines with their order's status.
SELECT o.order_id, i.order_item_id, o.status FROM shop_order_items i
JOIN (SELECT DISTINCT order_id, status FROM shop_orders) o ON o.order_id = i.order_id
