-- uses: postings
SELECT transaction_id, change::DOUBLE AS signed_amount FROM postings
