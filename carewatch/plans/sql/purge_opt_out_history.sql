-- The store without the series of the opt-out families.
SELECT * FROM metric_values
WHERE metric NOT IN (SELECT metric FROM metric_catalog WHERE family IN ('opt_outs', 'attributed_opt_outs'))
