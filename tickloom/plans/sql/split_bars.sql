SELECT *, CASE WHEN date >= '2026-01-01' AND date < '2026-04-31' THEN 'train'
               WHEN date >= '2026-05-01' AND date < '2026-05-31' THEN 'trade' END AS split
FROM build_bar_dataset
WHERE split IS NOT NULL
