SELECT order_id, quantity, unit_shipping_cost
FROM wh_transaction
QUALIFY unit_shipping_cost * count(unit_shipping_cost) OVER () > 3 * sum(unit_shipping_cost) OVER ()
