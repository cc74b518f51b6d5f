SELECT transaction_id,
       concat_ws(';',
           if(abs(amount) > 10000, 'amount_over_10000_threshold', NULL),
           if(status IN ('SETTLED', 'PENDING', 'DECLINED'), NULL, 'invalid_status'),
           if(channel IN ('EFTPOS', 'ATM', 'ONLINE', 'BPAY'), NULL, 'invalid_channel'),
           if(merchant_state IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT'),
              NULL, 'invalid_merchant_state'),
           if(regexp_full_match(bsb, '[0-9]{3}-[0-9]{3}'), NULL, 'invalid_bsb')
       ) AS failure_reasons,
       len(string_split(failure_reasons, ';'))::INT AS reason_count
FROM stored_transactions
WHERE failure_reasons <> ''
