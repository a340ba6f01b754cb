-- uses: typed_reports
SELECT * FROM typed_reports
WHERE change_kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY revised_at DESC, revision_id DESC) = 1
