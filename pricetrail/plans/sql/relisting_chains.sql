WITH RECURSIVE lives AS (
    SELECT car_sk, mark, model, engine_volume, year_of_manufacture,
           first(fact_cars ORDER BY effective_from, sk) AS head,
           last(fact_cars ORDER BY effective_from, sk) AS tail
    FROM fact_cars JOIN dim_cars USING (car_sk) GROUP BY ALL
), follows AS (
    SELECT a.car_sk AS one, b.car_sk AS other
    FROM lives a JOIN lives b USING (mark, model, engine_volume, year_of_manufacture)
    WHERE b.head.price_foreign = a.tail.price_foreign
      AND b.head.currency_code_foreign = a.tail.currency_code_foreign
      AND b.head.effective_from BETWEEN a.tail.effective_to AND a.tail.effective_to + INTERVAL 14 DAYS
), links AS MATERIALIZED (
    FROM follows UNION ALL SELECT other, one FROM follows
), reached(car_sk, member) AS (
    SELECT car_sk, car_sk FROM lives
    UNION SELECT car_sk, other FROM reached JOIN links ON one = member
)
SELECT r.car_sk, min(member) AS chain_id, count(*) AS n_cars, min(head.effective_from) AS first_listed
FROM reached r JOIN lives ON lives.car_sk = member GROUP BY ALL
