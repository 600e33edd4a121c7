-- uses: clean_history
-- Clean history rows once per usable fold side, with the trainable flag.
WITH sides AS (
  SELECT h.* EXCLUDE (role, id), p.fold_no, 'train' AS role
  FROM clean_history h JOIN fold_plan p ON h.date <= p.train_end
  UNION ALL
  SELECT h.* EXCLUDE (role, id), p.fold_no, 'val' AS role
  FROM clean_history h JOIN fold_plan p ON h.date BETWEEN p.val_start AND p.val_end
), usable AS (
  SELECT fold_no FROM sides GROUP BY fold_no
  HAVING count(*) FILTER (WHERE role = 'train') > 0 AND count(*) FILTER (WHERE role = 'val') > 0
)
SELECT sides.*, CASE WHEN open = 1 AND sales > 0 THEN 1 ELSE 0 END AS trainable
FROM sides WHERE fold_no IN (SELECT fold_no FROM usable)
