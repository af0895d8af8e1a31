-- uses: partner_directory
SELECT
    store_name, branch_name, partner_id,
    first(partner_id) OVER (spellings_of_one ORDER BY records DESC, store_name, branch_name) AS main_partner_id,
    records,
    count(*) OVER spellings_of_one AS spellings
FROM partner_directory
WINDOW spellings_of_one AS (
    PARTITION BY
        trim(regexp_replace(lower(nfc_normalize(store_name)), '[ \t\r\n]+', ' ', 'g'), ' '),
        trim(regexp_replace(lower(nfc_normalize(branch_name)), '[ \t\r\n]+', ' ', 'g'), ' ')
)
