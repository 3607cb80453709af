WITH people AS (
    SELECT customer_id, born_on, regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name
    FROM customers
    WHERE born_on <> DATE '1900-01-01' AND name <> ''
)
SELECT a.customer_id, b.customer_id AS other_customer_id, a.born_on,
       CAST(a.name <> b.name AS BIGINT) AS n_edits
FROM people a JOIN people b ON a.born_on = b.born_on AND a.customer_id < b.customer_id
-- One edit apart: equal up to some position, and after it once a character is skipped.
WHERE list_bool_or([
    left(a.name, i) = left(b.name, i)
    AND (substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
         OR substr(a.name, i + 1) = substr(b.name, i + 2))
    FOR i IN range(length(a.name) + 1)
])
