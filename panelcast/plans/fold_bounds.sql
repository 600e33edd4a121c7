-- uses: fold_rows
SELECT fold_no,
       max(date) FILTER (WHERE role = 'train') AS train_last,
       min(date) FILTER (WHERE role = 'val') AS val_first,
       max(date) FILTER (WHERE role = 'val') AS val_last,
       count(*) FILTER (WHERE role = 'train') AS n_train,
       count(*) FILTER (WHERE role = 'val') AS n_val,
       count(*) FILTER (WHERE role = 'train' AND trainable = 1) AS n_train_trainable,
       count(*) FILTER (WHERE role = 'val' AND trainable = 1) AS n_val_trainable
FROM fold_rows GROUP BY fold_no
