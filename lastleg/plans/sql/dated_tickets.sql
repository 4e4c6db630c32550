-- Tickets with their day, their category and whether that counts against the rider.
SELECT t.rider_id, t.date_raised, t.date_raised::DATE AS date, t.category_id, c.category,
       coalesce(NOT contains(translate(c.category, 'ADINOT', 'adinot'), 'addition'), false) AS counted
FROM tickets t
LEFT JOIN ticket_categories c ON c.id = t.category_id
