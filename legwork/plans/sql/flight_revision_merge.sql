-- uses: ingest_flights, winning_revisions
SELECT *, NULL::BIGINT AS revision_id
FROM ingest_flights WHERE leg_id NOT IN (SELECT leg_id FROM winning_revisions)
UNION ALL
SELECT * EXCLUDE (revised_at, change_kind, raw_date)
FROM winning_revisions WHERE change_kind = 'upsert' AND year(fl_date) = 2019 AND quarter(fl_date) = 1
