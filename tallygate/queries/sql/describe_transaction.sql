SELECT transaction_id,
       list_aggregate([merchant_name, channel], 'string_agg', ' - ') AS standard_description
FROM stored_transactions
