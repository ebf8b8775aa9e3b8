WITH paid AS (FROM shop_orders WHERE status NOT IN (0, -6, -7) AND buyer_id IS NOT NULL),
february AS (SELECT buyer_id FROM paid WHERE strftime(created_at, '%Y-%m') = '2015-02'),
march AS (SELECT buyer_id FROM paid WHERE strftime(created_at, '%Y-%m') = '2015-03')
SELECT 'either' AS list_name, buyer_id FROM (FROM february UNION FROM march)
UNION ALL SELECT 'kept', buyer_id FROM (FROM february INTERSECT FROM march)
UNION ALL SELECT 'lost', buyer_id FROM (FROM february EXCEPT FROM march)
UNION ALL SELECT 'gained', buyer_id FROM (FROM march EXCEPT FROM february)
