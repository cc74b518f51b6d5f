-- uses: typed_transactions
SELECT line_id,
       if(abs(amount) < 0.5, 0.5, abs(amount))::DOUBLE AS normalized_amount,
       if(merchant_category = 'Salary', 'CREDIT', 'DEBIT') AS derived_type,
       if(derived_type = 'CREDIT', normalized_amount, -normalized_amount) AS signed_amount,
       nullif(concat_ws(' - ', merchant_name, channel), '') AS standard_description
FROM typed_transactions
