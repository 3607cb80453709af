SELECT table_name, count(id) AS n_rows, count(id) - count(DISTINCT id) AS n_copies,
       count(DISTINCT id) FILTER (null_required OR unknown_value OR non_positive) AS n_quarantined,
       n_rows - n_copies - n_quarantined AS n_loaded
FROM $table_names LEFT JOIN $row_checks USING (table_name)
GROUP BY table_name
