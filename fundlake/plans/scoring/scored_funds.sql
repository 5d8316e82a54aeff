-- Every fund scored in three contests: the whole market, the whole market on the master's expense
-- ratios, and the fund's own sub-category.
WITH entries AS (
    SELECT metrics.* EXCLUDE (expense_ratio),
           unnest(['market', 'master costs', 'peers']) AS contest,
           unnest(['', '', coalesce(sub_category, 'Unknown')]) AS league,
           unnest([expense_ratio, parse_number(expense_ratio_pct), expense_ratio]) AS expense_ratio
    FROM fund_metrics AS metrics LEFT JOIN first_listings USING (amfi_code)
),
criteria AS (
    SELECT contest, league, amfi_code,
           unnest(range(6)) AS criterion,
           round(unnest([
               -cagr_3y, -sharpe_ratio, -alpha, expense_ratio, abs(max_drawdown), -sortino_ratio
           ]), 10) AS value
    FROM entries
),
ranks AS (
    SELECT contest, amfi_code, list(place ORDER BY criterion) AS places
    FROM (
        SELECT *, if(value IS NULL, NULL, (rank() OVER field + count(*) OVER field) / 2) AS place
        FROM criteria
        WINDOW field AS (PARTITION BY contest, league, criterion ORDER BY value NULLS LAST)
    )
    GROUP BY ALL
),
scores AS (
    SELECT *,
           count(*) OVER (PARTITION BY contest, league) AS peer_count,
           0.30 * places[1] + 0.25 * places[2] + 0.20 * places[3] + 0.15 * places[4]
               + 0.10 * places[5] AS weighted_rank_sum,
           if(peer_count = 1, 100, 100 * (peer_count - weighted_rank_sum) / (peer_count - 1))
               AS composite_score
    FROM entries JOIN ranks USING (contest, amfi_code)
)
SELECT *,
       if(composite_score IS NULL, NULL, (rank() OVER field + count(*) OVER field) / 2)
           AS composite_rank
FROM scores
WINDOW field AS (PARTITION BY contest, league ORDER BY round(composite_score, 10) DESC NULLS LAST)
