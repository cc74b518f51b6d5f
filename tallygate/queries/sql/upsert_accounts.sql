-- uses: upserted_accounts
SELECT * EXCLUDE (is_upserted) FROM upserted_accounts
