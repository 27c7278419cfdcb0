WITH rates AS MATERIALIZED {{sources/xml_rates_scan}}
SELECT * FROM {{plans/rows_at_rates}}
