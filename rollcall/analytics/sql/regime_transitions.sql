SELECT year, from_regime, regime AS to_regime, count(*) AS moves, count(DISTINCT niu) AS taxpayers,
    count(*) / sum(count(*)) OVER (PARTITION BY year, from_regime) AS share
FROM (SELECT *, lag(regime) OVER (PARTITION BY niu ORDER BY period) AS from_regime FROM monthly_rows WHERE regime != '')
WHERE from_regime != regime GROUP BY year, from_regime, regime
