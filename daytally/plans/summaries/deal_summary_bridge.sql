SELECT
    strftime(created_on, '%Y%m')::INT AS year_month,
    day(created_on)::INT AS day,
    sum(fee)::BIGINT AS gmv,
    sum(if(status = 0, fee, 0))::BIGINT AS awaiting,
    sum(if(status = -6, fee, 0))::BIGINT AS cancelled,
    sum(if(status = -7, fee, 0))::BIGINT AS timed_out,
    gmv - awaiting - cancelled - timed_out AS deal,
    sum(if(status BETWEEN -5 AND -1, fee, 0))::BIGINT AS in_return,
    deal - in_return AS net_deal
FROM good_items
GROUP BY created_on
