-- Daily returns of the proposed weights, for universes with weights and at least two dates.
SELECT universe_id, date, sum(weight * daily_return) / sum(weight) AS daily_return
FROM universe_returns JOIN fund_universes USING (universe_id, amfi_code)
WHERE isfinite(weight) AND weight > 0
GROUP BY universe_id, date
QUALIFY count(*) OVER (PARTITION BY universe_id) >= 2
