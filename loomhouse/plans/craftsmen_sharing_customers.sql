WITH members AS (
    SELECT DISTINCT craftsman_id, customer_id FROM f_orders
), sizes AS (
    SELECT craftsman_id, count(*) AS customers FROM members GROUP BY craftsman_id
), pairs AS (
    SELECT a.craftsman_id, b.craftsman_id AS other_craftsman_id, count(*) AS common_customers
    FROM members a JOIN members b ON a.customer_id = b.customer_id AND a.craftsman_id <> b.craftsman_id
    GROUP BY ALL HAVING count(*) > 1
), scored AS (
    SELECT p.*, common_customers * common_customers / (s.customers * o.customers) AS similarity
    FROM pairs p JOIN sizes s USING (craftsman_id) JOIN sizes o ON o.craftsman_id = p.other_craftsman_id
)
SELECT craftsman_id,
       CAST(row_number() OVER (PARTITION BY craftsman_id ORDER BY similarity DESC, other_craftsman_id) AS INTEGER) AS position,
       other_craftsman_id, common_customers, similarity
FROM scored
QUALIFY position <= 10
