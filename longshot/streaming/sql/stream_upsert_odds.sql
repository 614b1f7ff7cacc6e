SELECT * FROM ${upsert_odds}
