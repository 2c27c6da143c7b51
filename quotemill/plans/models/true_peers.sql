-- The true peers, which the job returns exactly for a class that is small enough to search in full.
-- with: pair_correlations
SELECT asset_id, peer_id, (row_number() OVER ranking)::INT AS peer_rank, correlation
FROM pair_correlations
WINDOW ranking AS (PARTITION BY asset_id ORDER BY round(correlation, 12) DESC, peer_id)
QUALIFY peer_rank <= 5
