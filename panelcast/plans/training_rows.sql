-- uses: fold_rows
SELECT * FROM fold_rows WHERE role = 'train' AND trainable = 1
