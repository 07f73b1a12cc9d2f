-- uses: current_orders
SELECT sale_month, plan_family, count(*) AS order_count,
       count(*) FILTER (units = 0) AS no_service, count(*) FILTER (units = 1) AS single_play,
       count(*) FILTER (units = 2) AS double_play, count(*) FILTER (units = 3) AS triple_play,
       count(*) FILTER (internet = 1) AS households, sum(units)::BIGINT AS services,
       count(*) / sum(count(*)) OVER (PARTITION BY sale_month) AS month_share
FROM (SELECT strftime(sale_date, '%Y%m') AS sale_month, internet,
             if(regexp_full_match(plan, '(5116|5143)(_F)?'), plan[:4], 'other') AS plan_family,
             len([flag FOR flag IN [internet, voice, tv] IF flag = 1]) AS units
      FROM current_orders WHERE sale_date IS NOT NULL)
GROUP BY sale_month, plan_family
