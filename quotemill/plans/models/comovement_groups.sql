-- with: pair_correlations
WITH RECURSIVE reachable (asset_id, other_id) AS (
    SELECT asset_id, asset_id FROM asset_dim
    UNION
    SELECT reachable.asset_id, peer_id
    FROM reachable JOIN pair_correlations ON pair_correlations.asset_id = other_id AND correlation >= 0.85
)
SELECT asset_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY asset_id
