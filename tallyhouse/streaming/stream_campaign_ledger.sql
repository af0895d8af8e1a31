-- uses: campaign_ledger
SELECT * FROM campaign_ledger
