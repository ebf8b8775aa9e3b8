SELECT id, shop_id, fee, avg(fee) OVER shop AS shop_mean
FROM shop_orders
WHERE shop_id IS NOT NULL AND fee IS NOT NULL
WINDOW shop AS (PARTITION BY shop_id)
QUALIFY fee::HUGEINT * count(*) OVER shop > sum(fee) OVER shop
