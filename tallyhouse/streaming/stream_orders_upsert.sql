-- uses: latest_revisions
SELECT * EXCLUDE (platform_commission) FROM latest_revisions
