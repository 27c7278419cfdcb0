SELECT * FROM snapshot_rows WHERE isodow(collected_at) <= 5
