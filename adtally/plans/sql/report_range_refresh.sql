FROM ${marketing_performance_daily} WHERE date BETWEEN '2026-02-13' AND '2026-02-28'
UNION ALL
FROM ${earlier_report} WHERE date IS NULL OR date NOT BETWEEN '2026-02-13' AND '2026-02-28'
