SELECT s.patient_id, stay_start, stay_end, count(claim_id) AS carrier_claims, min(total_payment) AS stay_payment,
       sum(if(claims_start_date <= stay_end, payment_amt, 0)) AS during_payment,
       sum(if(claims_start_date > stay_end, payment_amt, 0)) AS after_payment,
       stay_payment + during_payment + after_payment AS episode_payment
FROM stays s LEFT JOIN carrier c
  ON c.patient_id = s.patient_id AND claims_start_date >= stay_start
 AND claims_start_date - stay_end <= least(30, coalesce(days_to_next - 1, 30))
GROUP BY 1, 2, 3
