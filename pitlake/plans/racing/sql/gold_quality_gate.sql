-- uses: check_gold_tables, check_gold_consistency, reconcile_layers
SELECT coalesce(part, 'all') AS suite, count(*) AS checks,
  count(*) FILTER (NOT ok AND severity = 'error') AS failed_errors,
  count(*) FILTER (NOT ok AND severity = 'warn') AS failed_warnings, failed_errors = 0 AS passed
FROM (
  SELECT 'tables', severity, passed FROM check_gold_tables
  UNION ALL SELECT 'consistency', 'error', passed FROM check_gold_consistency
  UNION ALL SELECT 'reconciliation', 'error', passed FROM reconcile_layers
) outcomes(part, severity, ok)
GROUP BY ROLLUP (part)
