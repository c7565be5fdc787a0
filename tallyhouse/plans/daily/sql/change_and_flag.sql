-- Two columns computed from the columns today and yesterday.
CASE WHEN today IS NULL THEN NULL
     WHEN yesterday = 0 THEN 0
     ELSE (today - yesterday) / yesterday * 100 END AS pct_change,
if(abs(pct_change) > 0.5, 'Yes', 'No') AS significant
