WITH checked AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, id) > 1 AS repeats FROM $row_checks
)
SELECT table_name,
       unnest(['duplicate_key', 'null_required', 'unknown_value', 'non_positive', 'orphan'])
           AS check_name,
       unnest([count(DISTINCT id) FILTER (repeats), count(*) FILTER (null_required),
               count(*) FILTER (unknown_value), count(*) FILTER (non_positive),
               count(*) FILTER (orphan)]) AS n_violations
FROM $table_names LEFT JOIN checked USING (table_name)
GROUP BY table_name
