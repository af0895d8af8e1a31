-- uses: growth_monthly
SELECT * FROM growth_monthly WHERE month IS NOT NULL
