WITH fetched AS MATERIALIZED {{jobs/rates_archive_sink}}
SELECT * FROM rate_archive WHERE rate_date NOT IN (SELECT rate_date FROM fetched)
UNION ALL SELECT * FROM fetched
