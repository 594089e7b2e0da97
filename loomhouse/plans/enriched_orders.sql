-- Every fact with its craftsman, customer and product attributes.
SELECT o.order_id, o.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday,
       c.craftsman_email, o.customer_id, cu.customer_name, cu.customer_address, cu.customer_birthday,
       cu.customer_email, o.product_id, p.product_source, p.product_name, p.product_description,
       p.product_type, p.product_price, o.order_created_date, o.order_completion_date, o.order_status
FROM f_orders o JOIN d_craftsmans c ON o.craftsman_id = c.craftsman_id JOIN d_customers cu ON o.customer_id = cu.customer_id JOIN d_products p ON o.product_id = p.product_id
