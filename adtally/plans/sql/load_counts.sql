SELECT feed, load_epoch, count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict <> 'accepted') AS rejected
FROM ${judged_records}
GROUP BY ALL
