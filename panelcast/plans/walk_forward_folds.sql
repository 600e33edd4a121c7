-- uses: fold_rows
SELECT fold_no, role, store_id, date, trainable FROM fold_rows
