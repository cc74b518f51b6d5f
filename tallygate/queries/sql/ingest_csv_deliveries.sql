-- uses: accepted_transactions as transaction_feed, batch_outcomes
SELECT d.line_id, d.delivery,
       CASE WHEN NOT complete THEN 'incomplete_delivery'
            WHEN is_malformed THEN 'malformed'
            ELSE o.outcome END AS outcome,
       l.transaction_id, l.amount::DOUBLE AS amount, l.status
FROM delivered_transactions d
LEFT JOIN batch_outcomes o ON o.line_id = d.line_id
LEFT JOIN batch_outcomes l ON l.line_id = d.line_id AND l.outcome = 'loaded'
