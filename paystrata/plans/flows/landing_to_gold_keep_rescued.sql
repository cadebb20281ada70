-- uses: gold_from_landing
SELECT * EXCLUDE (keep_rescued) FROM gold_from_landing WHERE keep_rescued
