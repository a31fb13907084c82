SELECT DISTINCT ON (date, currency) date AS rate_date, currency, usd_rate, data_source
FROM forex_rates
ORDER BY load_epoch DESC, usd_rate DESC, load_date DESC, data_source DESC
