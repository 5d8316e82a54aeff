SELECT row_number() OVER (ORDER BY round(composite_score, 10) DESC NULLS LAST, amfi_code)::INT
           AS position,
       amfi_code, fund_name, composite_score, composite_rank
FROM fund_scorecard
QUALIFY position <= 10
