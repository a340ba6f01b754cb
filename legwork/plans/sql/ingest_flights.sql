-- uses: typed_reports
SELECT * EXCLUDE (revision_id, revised_at, change_kind, raw_date)
FROM typed_reports
WHERE revision_id IS NULL AND year(fl_date) = 2019 AND quarter(fl_date) = 1
