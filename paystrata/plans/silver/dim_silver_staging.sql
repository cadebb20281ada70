-- uses: dim_changes
SELECT * EXCLUDE (committed_at) FROM dim_changes
