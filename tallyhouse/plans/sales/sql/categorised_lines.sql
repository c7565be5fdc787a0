-- Order lines that reach a category.
SELECT l.*, p.product_name, c.category_name
FROM ({{priced_lines}}) l
JOIN products p USING (product_id)
JOIN categories c USING (category_id)
