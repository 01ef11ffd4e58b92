-- uses: landed_entries, src_page_audit
WITH landed AS (SELECT playlist_id, video_id FROM landed_entries),
kept AS (SELECT playlist_id, video_id FROM playlist_items WHERE video_id IS NOT NULL),
changes AS (
    SELECT *, 'added' AS outcome FROM (FROM landed EXCEPT FROM kept)
    UNION ALL
    SELECT *, 'removed' FROM (FROM kept EXCEPT FROM landed)
)
SELECT * FROM changes WHERE playlist_id IN (SELECT playlist_id FROM src_page_audit WHERE complete)
