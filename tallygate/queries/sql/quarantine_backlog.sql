-- uses: formats
SELECT transaction_id, count(*) AS entry_count, count(DISTINCT dag_run_id) AS run_count,
       max(entry_id) AS latest_entry_id, min(quarantined_at) AS first_quarantined_at,
       (DATE '2024-02-01' - first_quarantined_at::DATE)::INT AS age_days,
       list_aggregate(list_sort(list_distinct(flatten(list(failure_reasons)))), 'string_agg', ';')
           AS all_reasons,
       bool_or(entry_id IN (SELECT entry_id FROM quarantine_fixes)) AS has_fix
FROM stored_quarantine ANTI JOIN stored_transactions USING (transaction_id), formats
WHERE transaction_id NOT IN missing
GROUP BY transaction_id
