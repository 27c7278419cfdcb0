SELECT id, currency, price, max(price) OVER (PARTITION BY id, currency) AS peak_price, collected_at
FROM snapshot_rows
WHERE id IS NOT NULL AND currency IS NOT NULL AND collected_at IS NOT NULL AND price > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, price, currency) = 1
    AND price <= 0.9 * peak_price::DECIMAL(28, 2)
