-- uses: winning_revisions
SELECT leg_id, revision_id, revised_at, false AS deleted, fl_date, origin, dest, arr_delay, cancelled
FROM winning_revisions WHERE change_kind = 'upsert'
UNION ALL
SELECT leg_id, revision_id, revised_at, true, NULL, NULL, NULL, NULL, NULL
FROM winning_revisions WHERE change_kind = 'delete'
