-- uses: daily_batches, stored_mark
-- The daily runs one after another: whether each row is loaded.
WITH RECURSIVE offers AS (
    SELECT row_number() OVER (ORDER BY batch_date) AS step,
           list({line: line_id, id: transaction_id, moment: transaction_date}) AS offered
    FROM daily_batches
    WHERE good AND transaction_id NOT IN (SELECT transaction_id FROM stored_transactions)
    GROUP BY batch_date
), runs AS (
    SELECT 0::BIGINT AS step, high_water AS mark, []::VARCHAR[] AS ids, []::BIGINT[] AS lines
    FROM stored_mark
    UNION ALL
    SELECT step,
           greatest(mark, list_max([r.moment FOR r IN taken])),
           ids || [r.id FOR r IN taken],
           [r.line FOR r IN taken]
    FROM (
        SELECT offers.step, mark, ids,
               list_filter(offered, lambda r: r.moment > mark AND r.id NOT IN ids) AS taken
        FROM runs JOIN offers ON offers.step = runs.step + 1
    )
)
SELECT *, line_id IN (SELECT unnest(lines) FROM runs) AS loaded
FROM daily_batches
