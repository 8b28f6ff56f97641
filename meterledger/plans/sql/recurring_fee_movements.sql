-- The fee of every subscriber at the end of each month, against the month before.
WITH months AS (
  SELECT unnest(generate_series(DATE '2021-12-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start
), versions AS (
  SELECT plan_id, date_trunc('month', changed_at)::DATE AS month_start, monthly_fee,
         row_number() OVER (PARTITION BY plan_id, date_trunc('month', changed_at)
                            ORDER BY changed_at DESC, contracted_kwh DESC NULLS LAST, monthly_fee DESC NULLS LAST,
                                     nominal_discount_pct DESC NULLS LAST) AS version_rank
  FROM plan_history
), fees AS (
  SELECT s.subscriber_id, s.partner_id, m.month_start,
         CASE WHEN p.plan_id IS NULL THEN 0 ELSE coalesce(v.monthly_fee, p.monthly_fee, 0) END AS fee
  FROM subscribers s
  JOIN months m ON s.signed_on <= last_day(m.month_start) AND (s.cancelled_on IS NULL OR s.cancelled_on > last_day(m.month_start))
  LEFT JOIN plans p ON p.plan_id = s.plan_id
  LEFT JOIN versions v ON v.plan_id = s.plan_id AND v.month_start = m.month_start AND v.version_rank = 1
), pairs AS (
  SELECT coalesce(n.partner_id, b.partner_id) AS partner_id,
         coalesce(n.month_start, (b.month_start + INTERVAL 1 MONTH)::DATE) AS month_start, n.fee AS now, b.fee AS before
  FROM fees n FULL JOIN fees b ON b.subscriber_id = n.subscriber_id AND (b.month_start + INTERVAL 1 MONTH)::DATE = n.month_start
)
SELECT partner_id, month_start, count(now) AS active,
       coalesce(sum(before), 0) AS opening_fees,
       coalesce(sum(now) FILTER (before IS NULL), 0) AS new_fees,
       coalesce(sum(now - before) FILTER (now > before), 0) AS raised_fees,
       coalesce(sum(now - before) FILTER (now < before), 0) AS lowered_fees,
       coalesce(-sum(before) FILTER (now IS NULL), 0) AS lost_fees,
       coalesce(sum(now), 0) AS closing_fees
FROM pairs WHERE month_start BETWEEN DATE '2022-01-01' AND DATE '2025-12-01'
GROUP BY partner_id, month_start
