-- The unplanned stops with a machine and a start.
SELECT * FROM maintenance_orders
WHERE order_type = 'breakdown' AND equipment_id IS NOT NULL AND started_at IS NOT NULL
