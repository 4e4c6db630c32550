-- The configured weight of a grocery order.
SELECT 0.75::DECIMAL(12, 2) AS b
