WITH due AS (
    SELECT modalidade, valor_disponivel,
           CASE WHEN regexp_full_match(data_vencimento, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(data_vencimento AS DATE) END - DATE '2025-07-01' AS days
    FROM lifecycle_docs
    WHERE valor_disponivel >= 0.005
)
SELECT modalidade,
       CASE WHEN days < 0 THEN 'past_due' WHEN days <= 30 THEN '0_30' WHEN days <= 60 THEN '31_60'
            WHEN days <= 90 THEN '61_90' WHEN days > 90 THEN 'over_90' ELSE 'unknown' END AS band,
       count(*) AS receivables, round(coalesce(fsum(valor_disponivel), 0), 2) + 0 AS total_disponivel,
       sum(days * valor_disponivel) / sum(valor_disponivel) AS weighted_days
FROM due
GROUP BY modalidade, band
