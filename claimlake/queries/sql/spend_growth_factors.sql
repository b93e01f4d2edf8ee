WITH years AS (
    SELECT s.state_code, s.year, count(patient_id) AS members, coalesce(sum(total_payment), 0) AS payment,
           coalesce(sum(inpatient_count + carrier_count) / count(*), 0) AS use,
           sum(total_payment) / nullif(sum(inpatient_count + carrier_count), 0) AS price
    FROM (SELECT DISTINCT state_code, unnest(range(2008, 2011)) AS year FROM member_years) s
    LEFT JOIN member_years m ON m.state_code IS NOT DISTINCT FROM s.state_code AND m.year = s.year GROUP BY ALL)
SELECT b.state_code, b.year, round(b.payment - a.payment, 2) AS payment_change,
       if(a.members = 0, b.payment, (b.members - a.members) * a.use * coalesce(a.price, 0)) AS membership_effect,
       if(a.members = 0, 0, b.members * (b.use - a.use) * coalesce(a.price, b.price, 0)) AS use_effect,
       b.members * b.use * coalesce(b.price - a.price, 0) AS price_effect
FROM years a JOIN years b ON a.state_code IS NOT DISTINCT FROM b.state_code AND b.year = a.year + 1
