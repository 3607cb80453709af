WITH cut AS (
    SELECT line_id, file_format, ' ' AS separator, string_split(raw_line, ',') AS cells,
           CASE WHEN raw_line IS NULL THEN 'no text' WHEN len(cells) <> 7 THEN 'not 7 fields' END
               AS misshapen
    FROM txn_feed
    WHERE file_format = 'csv'
    UNION ALL
    SELECT line_id, file_format, 'T',
           [CASE WHEN json_extract_string(document, member) IS NULL THEN ''
                 WHEN (json_type(document, member) = 'VARCHAR') <> ends_with(member, '_id')
                 THEN json_extract_string(document, member)
                 ELSE '?' END
            FOR member IN
                ['txn_id', 'account_id', 'ts', 'txn_type', 'status', 'amount', 'counterparty_id']],
           CASE WHEN raw_line IS NULL THEN 'no text' WHEN document IS NULL THEN 'not one JSON value' END
    FROM (SELECT *, if(json_valid(raw_line), raw_line, NULL) AS document FROM txn_feed)
    WHERE file_format = 'json'
),
trimmed AS (SELECT *, [trim(cell, ' ') FOR cell IN cells] AS f FROM cut),
judged AS (
    SELECT line_id, file_format, f,
           CASE WHEN misshapen IS NOT NULL THEN misshapen
                WHEN f[1] NOT SIMILAR TO '[0-9]{1,18}' THEN 'invalid txn_id'
                WHEN f[2] NOT SIMILAR TO '[0-9]{1,18}' THEN 'invalid account_id'
                WHEN f[3] NOT SIMILAR TO
                     ('\d{4}-\d\d-\d\d' || separator || '([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                     OR try_cast(f[3] AS TIMESTAMP) IS NULL THEN 'invalid ts'
                WHEN lower(f[4]) NOT IN ('deposit', 'withdrawal', 'transfer', 'purchase')
                     THEN 'invalid txn_type'
                WHEN lower(f[5]) NOT IN ('posted', 'declined') THEN 'invalid status'
                WHEN f[6] NOT SIMILAR TO '\d{1,16}(\.\d\d?)?' OR try_cast(f[6] AS DECIMAL(18, 2)) = 0
                     THEN 'invalid amount'
                WHEN f[7] NOT SIMILAR TO '[0-9]{0,18}' THEN 'invalid counterparty_id' END AS reason
    FROM trimmed
)
SELECT line_id, reason IS NULL AS accepted, v[1]::BIGINT AS txn_id, v[2]::BIGINT AS account_id,
       v[3]::TIMESTAMP AS ts, lower(v[4]) AS txn_type, lower(v[5]) AS status,
       v[6]::DECIMAL(18, 2) AS amount, nullif(v[7], '')::BIGINT AS counterparty_id, reason, file_format
FROM (SELECT *, if(reason IS NULL, f, NULL) AS v FROM judged)
