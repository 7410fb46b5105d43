SELECT id AS order_id, order_date, customer_id, employee_id, status, notes,
       created_at AS valid_from,
       (SELECT MIN(later.created_at) FROM sales_orders later
        WHERE later.id = o.id AND later.created_at > o.created_at) AS valid_to
FROM (SELECT DISTINCT * FROM sales_orders) o
