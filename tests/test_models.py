"""Test the ML models against brute-force references, synthetic data with known structure and holdout dates."""

import math
from datetime import date, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_distinct,
    max_by,
    spark_partition_id,
)

from quotemill.plans.models import correlation, forecasts
from quotemill.plans.models.anomalies import snapshot_anomaly_scores
from quotemill.plans.models.compared import explode_pairs
from quotemill.plans.models.factor import market_factor
from quotemill.plans.models.garch import volatility_model_per_asset
from quotemill.plans.models.groups import comovement_groups
from quotemill.plans.models.peers import correlated_peers, find_peers
from quotemill.plans.models.reach import TILE_KEY, build_candidate_tiles
from quotemill.plans.models.regimes import market_regimes
from quotemill.plans.models.segments import FEATURES, asset_segments
from quotemill.plans.models.series import read_class_series
from quotemill.plans.models.splits import share_splits, split_adjusted_comparison
from quotemill.plans.quality.prices import bad_price_ticks
from quotemill.plans.warehouse.daily import daily_close
from quotemill.schemas import ASSET_DIM, PRICE_FACT
from quotemill.statements import read_statement, get_job_statement
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    at,
    query,
    collect_sorted_rows,
    create_session_with_config,
    shuffled_bytes,
    read_stored_rows,
)


def query_daily_returns(source):
    daily_sql = (
        f"FROM ({get_job_statement(daily_close)}) JOIN asset_dim USING (asset_id)"
    )
    return query(
        source, f"{daily_sql} WHERE isfinite(return_1d) ORDER BY asset_id, price_date"
    ).to_pandas()


def write_daily_snapshots(source, asset_type, series):
    """Write one snapshot per asset per day from (close, dollar volume, return) tuples."""
    append_parquet_file(
        source,
        ASSET_DIM,
        [(asset_id, asset_type, f"S{asset_id}") for asset_id in series],
    )
    snapshots = [
        (asset_id, at("01-01 20:00") + timedelta(day), close, 1.0, volume, daily_return)
        for asset_id, rows in series.items()
        for day, (close, volume, daily_return) in enumerate(rows)
    ]
    append_parquet_file(source, PRICE_FACT, snapshots)


def assert_high_peer_recall(result_df, source):
    exact_peers = query(
        source, read_statement(Path(correlation.__file__).with_name("true_peers.sql"))
    )
    true_pairs, found_pairs = (
        {(a, b): corr for a, b, _, corr in collect_sorted_rows(rows)}
        for rows in (exact_peers, result_df)
    )
    common_pairs = true_pairs.keys() & found_pairs.keys()
    assert len(common_pairs) >= 0.9 * len(true_pairs) > 0
    assert all(
        found_pairs[pair] == pytest.approx(true_pairs[pair]) for pair in common_pairs
    )


def test_small_tiles_match_exact_result(spark, source, monkeypatch):
    rng = np.random.default_rng(1)
    chain = [rng.normal(size=60)]
    for _ in range(29):
        chain.append(0.95 * chain[-1] + 0.31 * rng.normal(size=60))
    with_gaps = np.where(
        rng.random((20, 60)) < 0.3, np.nan, chain[0] + rng.normal(size=(20, 60))
    )
    constant_on_overlap = [
        np.r_[np.full(40, 0.1), rng.normal(size=20)],
        np.r_[chain[0][:40], np.full(20, np.nan)],
    ]
    series = [
        *chain,
        *with_gaps,
        *constant_on_overlap,
        *[rng.normal(size=60)] * 9,
        np.zeros(60),
    ]
    asset_ids = rng.permutation(len(series)).tolist()
    write_daily_snapshots(
        source,
        "crypto",
        {
            key: [(1.0, 1.0, value) for value in row]
            for key, row in zip(asset_ids, series)
        },
    )
    monkeypatch.setattr(correlation, "TILE_SIDE", 10)
    assert_matches_sql(comovement_groups(spark, source), comovement_groups, source)
    assert_high_peer_recall(correlated_peers(spark, source), source)


def test_peer_search_meets_recall_target(spark, any_source):
    assert_high_peer_recall(correlated_peers(spark, any_source), any_source)


def test_cell_search_finds_most_true_peers(spark, source):
    rng = np.random.default_rng(2)
    returns = rng.normal(size=(1500, 4)) @ rng.normal(size=(4, 40)) + rng.normal(
        size=(1500, 40)
    )
    write_daily_snapshots(
        source,
        "stock",
        {key: [(1.0, 1.0, value) for value in row] for key, row in enumerate(returns)},
    )
    exact_corr = np.corrcoef(returns) - 2 * np.eye(len(returns))
    true_pairs = {
        (asset_id, peer_id)
        for asset_id, row in enumerate(exact_corr)
        for peer_id in np.argsort(-row)[:5]
    }

    peer_rows = collect_sorted_rows(
        correlated_peers(spark, source), "asset_id", "peer_id", "correlation"
    )
    assert len(true_pairs & {row[:2] for row in peer_rows}) >= 0.9 * len(true_pairs)
    assert all(
        corr == pytest.approx(exact_corr[asset_id, peer_id])
        for asset_id, peer_id, corr in peer_rows
    )

    no_aqe_session = create_session_with_config(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    )
    assert_rows_equal(
        correlated_peers(no_aqe_session, source).drop("peer_rank"), peer_rows
    )


def create_uncorrelated_series(spark, num_assets):
    returns = np.random.default_rng(3).normal(size=(num_assets, 40)).tolist()
    rows = [
        (asset_id, list(range(40)), row, "stock")
        for asset_id, row in enumerate(returns)
    ]
    return spark.createDataFrame(
        rows, "asset_id long, days array<int>, returns array<double>, asset_type string"
    )


def test_peer_search_shuffle_size_scales_linearly_with_asset_count(spark):
    def measure_shuffle_bytes_per_asset(num_assets):
        peers_df = find_peers(create_uncorrelated_series(spark, num_assets), 5)
        assert len(peers_df.collect()) == 5 * num_assets
        return shuffled_bytes(peers_df) / num_assets

    assert (
        0
        < measure_shuffle_bytes_per_asset(2500)
        <= 1.1 * measure_shuffle_bytes_per_asset(250)
    )


def test_peers_are_independent_of_block_and_grid_size(spark, monkeypatch):
    series_df = create_uncorrelated_series(spark, 200)
    expected = collect_sorted_rows(find_peers(series_df, 5))
    monkeypatch.setattr(correlation, "_BLOCK_RETURNS", 40 * 15)
    monkeypatch.setattr(correlation, "_COLUMN_BYTES", 15_000)
    assert_rows_equal(find_peers(series_df, 5), expected)


def test_empty_input_returns_no_peers(spark):
    assert find_peers(create_uncorrelated_series(spark, 0), 5).collect() == []


def test_highly_correlated_assets_are_grouped_together(spark, source):
    rng = np.random.default_rng(6)
    returns = np.repeat(rng.normal(size=(40, 40)), 10, axis=0) + rng.normal(
        0, 0.2, size=(400, 40)
    )
    write_daily_snapshots(
        source,
        "stock",
        {key: [(1.0, 1.0, value) for value in row] for key, row in enumerate(returns)},
    )
    groups_df = comovement_groups(spark, source)
    assert_rows_equal(
        groups_df, [(asset_id, asset_id // 10 * 10, 10) for asset_id in range(400)]
    )


def test_tile_pruning_skips_distant_clusters_without_losing_edges(
    spark, source, monkeypatch
):
    rng = np.random.default_rng(8)
    basis = np.linalg.qr(np.c_[np.ones(40), rng.normal(size=(40, 7))]).Q.T[1:]
    above_threshold = 0.851 * basis[0] + 0.525 * basis[5]
    below_threshold = 0.84 * basis[1] + 0.543 * basis[6]
    late_diverging = basis[2] + np.r_[np.zeros(35), rng.normal(size=5)]
    clusters = np.repeat(
        [*basis[:5], above_threshold, below_threshold, late_diverging], 30, axis=0
    )
    bridge = np.r_[basis[2][:35], np.full(5, np.nan)]
    series = [*(clusters + rng.normal(0, 1e-4, clusters.shape)), bridge]
    write_daily_snapshots(
        source,
        "stock",
        {key: [(1.0, 1.0, value) for value in row] for key, row in enumerate(series)},
    )

    tiles_df = (
        build_candidate_tiles(read_class_series(spark, source), 0.85, side=5)
        .select(*TILE_KEY)
        .distinct()
    )
    assert tiles_df.count() < 0.6 * math.comb(len(series) // 5 + 2, 2)
    monkeypatch.setattr(correlation, "TILE_SIDE", 5)
    expected_groups = [
        (0, 60),
        (30, 30),
        (60, 61),
        (90, 30),
        (120, 30),
        (0, 60),
        (180, 30),
        (60, 61),
        (60, 61),
    ]
    assert_rows_equal(
        comovement_groups(spark, source),
        [(key, *expected_groups[key // 30]) for key in range(len(series))],
    )


def test_explode_pairs_distributes_large_array_across_tasks(spark):
    pairs_df = explode_pairs(spark.sql("SELECT sequence(1, 500) AS ids")).withColumn(
        "task", spark_partition_id()
    )
    counts = pairs_df.agg(
        count("*"), count_distinct("asset_id_a", "asset_id_b"), count_distinct("task")
    ).first()
    assert counts[0] == counts[1] == math.comb(500, 2) and counts[2] > 2


def test_market_factor_matches_leading_singular_vector(spark, any_source):
    expected = []
    for asset_type, returns in query_daily_returns(any_source).groupby("asset_type"):
        eligible_returns = returns[
            returns.groupby("asset_id").return_1d.transform("size") >= 30
        ]
        matrix = eligible_returns.pivot(
            index="asset_id", columns="price_date", values="return_1d"
        )
        _, singular_values, vectors = np.linalg.svd(
            matrix.sub(matrix.mean(axis=1), axis=0).fillna(0).to_numpy()
        )
        factor = vectors[0] * np.sign(vectors[0][np.abs(vectors[0]).argmax()])
        explained_variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
        expected += [
            (asset_type, day, value, explained_variance_ratio)
            for day, value in zip(matrix.columns, factor)
        ]
    assert_rows_equal(market_factor(spark, any_source), expected)


def test_models_handle_constant_series(spark, source):
    write_daily_snapshots(
        source,
        "crypto",
        {
            1: [(1.0, 5.0, 0.1)] * 70,
            2: [(1.0, 5.0, 0.1)] * 70,
            3: [(1.0, 5.0, 0.0)] * 70,
        },
    )
    assert_rows_equal(market_factor(spark, source), [])
    assert_rows_equal(
        volatility_model_per_asset(spark, source).select("asset_id", "next_volatility"),
        [(1, 0.1), (2, 0.1)],
    )
    assert_rows_equal(
        asset_segments(spark, source).select("asset_id", "segment"),
        [(1, 2), (2, 2), (3, 1)],
    )
    assert_rows_equal(
        market_regimes(spark, source).select("regime").distinct(), [("calm",)]
    )
    assert (
        snapshot_anomaly_scores(spark, source)
        .where("is_anomaly IS NOT FALSE")
        .isEmpty()
    )


def compute_reference_garch(returns, alpha, beta):
    variance = long_run_variance = sum(
        daily_return**2 for daily_return in returns
    ) / len(returns)
    log_likelihood = 0.0
    for daily_return in returns:
        log_likelihood -= 0.5 * (math.log(variance) + daily_return**2 / variance)
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * daily_return**2
            + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, any_source):
    histories = query_daily_returns(any_source).groupby("asset_id").return_1d.agg(list)
    fits = collect_sorted_rows(volatility_model_per_asset(spark, any_source))
    assert {fit[0] for fit in fits} == {
        asset_id
        for asset_id, returns in histories.items()
        if len(returns) >= 30 and any(returns)
    }
    grid = [(a / 20, b / 20) for a, b in product(range(20), repeat=2) if a + b < 20]
    for asset_id, num_days, alpha, beta, log_likelihood, volatility in fits:
        assert (
            num_days == len(histories[asset_id])
            and min(alpha, beta) >= 0
            and alpha + beta <= 0.99
        )
        assert (log_likelihood, volatility) == pytest.approx(
            compute_reference_garch(histories[asset_id], alpha, beta)
        )
        assert (
            log_likelihood
            >= max(
                compute_reference_garch(histories[asset_id], *params)[0]
                for params in grid
            )
            - 1e-9
        )


def held_out(source):
    """Return examples with their key, asset type, trailing volatility, both targets and known-by-cutoff flags."""
    returns = query_daily_returns(source)
    by_asset = returns.groupby("asset_id")
    squared_returns = (returns.return_1d**2).groupby(returns.asset_id)
    is_before_cutoff = (returns.price_date < forecasts.DEFAULT_CUTOFF).groupby(
        returns.asset_id
    )
    return returns.assign(
        trailing=np.sqrt(
            sum(squared_returns.shift(lag) for lag in range(19, -1, -1)) / 20
        ),
        target=(sum(squared_returns.shift(-lead) for lead in range(1, 6)) / 5) ** 0.5,
        next_move=by_asset.return_1d.shift(-1).abs(),
        target_known=is_before_cutoff.shift(-5, fill_value=False),
        move_known=is_before_cutoff.shift(-1, fill_value=False),
    )[by_asset.cumcount() >= 19]


def get_scored_examples(predictions_df, examples):
    holdout = examples[examples.price_date >= forecasts.DEFAULT_CUTOFF]
    scored = holdout.merge(
        predictions_df.toArrow().to_pandas(),
        on=["asset_id", "price_date"],
        how="outer",
        indicator=True,
    )
    assert (scored._merge == "both").all()
    return scored


def test_volatility_forecast_beats_asset_type_mean_on_holdout(spark, sample, warehouse):
    examples = held_out(sample)
    scored = get_scored_examples(
        forecasts.volatility_forecast(spark, sample, warehouse=warehouse), examples
    )
    np.testing.assert_allclose(scored.actual, scored.target)
    baseline = scored.asset_type.map(
        examples[examples.target_known].groupby("asset_type").target.mean()
    )
    model_mae, baseline_mae = (
        (prediction - scored.actual).abs().mean()
        for prediction in (scored.forecast, baseline)
    )
    assert model_mae <= 0.9 * baseline_mae
    report_df = spark.read.parquet(f"{warehouse}/volatility_forecast_report.parquet")
    assert_rows_equal(report_df, [(scored.actual.count(), model_mae, baseline_mae)])


def test_classifier_matches_trailing_volatility_auc_and_is_calibrated(
    spark, sample, warehouse
):
    examples = held_out(sample)
    scored = get_scored_examples(
        forecasts.big_move_classifier(spark, sample, warehouse=warehouse), examples
    )
    assert (scored.big_move.isna() == scored.next_move.isna()).all()
    scored = scored.dropna(subset="next_move")
    is_big_move = (scored.next_move >= 0.05).to_numpy()
    assert (scored.big_move == is_big_move).all()

    def compute_auc_and_brier(scores):
        somers_d = np.sign(scores[is_big_move][:, None] - scores[~is_big_move]).mean()
        return (somers_d + 1) / 2, ((scores - is_big_move) ** 2).mean()

    base_rate = np.full(
        len(scored), (examples[examples.move_known].next_move >= 0.05).mean()
    )
    model, trailing, constant = map(
        compute_auc_and_brier,
        (scored.probability.to_numpy(), scored.trailing.to_numpy(), base_rate),
    )
    assert model[0] >= trailing[0] - 0.03 and model[1] < constant[1]
    report_df = spark.read.parquet(f"{warehouse}/big_move_classifier_report.parquet")
    assert_rows_equal(
        report_df,
        [
            ("model", *model),
            ("trailing_volatility", *trailing),
            ("training_rate", *constant),
        ],
    )


@pytest.mark.parametrize(
    "job", [forecasts.volatility_forecast, forecasts.big_move_classifier]
)
def test_predictions_on_edge_case_rows_have_no_lookahead(
    spark, odd_source, source, job
):
    append_parquet_file(source, ASSET_DIM, read_stored_rows(odd_source, ASSET_DIM))
    earlier_rows = [
        row
        for row in read_stored_rows(odd_source, PRICE_FACT)
        if row["snapshot_ts"] < at("03-03 00:00")
    ]
    append_parquet_file(source, PRICE_FACT, earlier_rows)
    full, truncated = (
        [(*row[:2], row[3]) for row in collect_sorted_rows(job(spark, path))]
        for path in (odd_source, source)
    )
    assert truncated and all(0 <= prediction <= 1 for *_, prediction in full)
    assert_rows_equal(truncated, [row for row in full if row[1] < date(2024, 3, 3)])


@pytest.mark.parametrize(
    "cutoff", [date(2024, 1, 1), date(2024, 2, 1)], ids=["no examples", "one label"]
)
def test_predictions_with_empty_or_single_label_training_set(spark, source, cutoff):
    write_daily_snapshots(source, "crypto", {1: [(1.0, 1.0, 0.01)] * 35})
    assert_rows_equal(
        forecasts.volatility_forecast(spark, source, cutoff=cutoff)
        .select("forecast")
        .distinct(),
        [(0.01,)],
    )
    assert_rows_equal(
        forecasts.big_move_classifier(spark, source, cutoff=cutoff)
        .select("probability")
        .distinct(),
        [(0.0,)],
    )


def test_segments_are_deterministic_kmeans_solution(spark, any_source, warehouse):
    segments_df = asset_segments(spark, any_source, warehouse=warehouse)
    assets = segments_df.toPandas().set_index("asset_id").sort_index()
    valid_returns = (
        query_daily_returns(any_source)
        .query("0 < volume_usd < inf")
        .assign(size=lambda pdf: np.log10(pdf.volume_usd))
    )
    expected_features = valid_returns.groupby("asset_id").agg(
        {"return_1d": ["mean", "std"], "size": "mean"}
    )
    features = assets[list(FEATURES)]
    np.testing.assert_allclose(
        features,
        expected_features[valid_returns.groupby("asset_id").size() >= 20],
        atol=1e-12,
    )

    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(assets.segment).mean()
    nearest_segment = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2).argmin(axis=1) + 1
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.volatility.is_monotonic_increasing
    )
    assert (nearest_segment == assets.segment).mean() >= 0.98
    stored_centroids_df = spark.read.parquet(
        f"{warehouse}/asset_segment_centres.parquet"
    ).drop("assets")
    assert_rows_equal(
        stored_centroids_df,
        features.groupby(assets.segment).mean().itertuples(name=None),
    )

    no_aqe_session = create_session_with_config(
        spark, {"spark.sql.shuffle.partitions": 5, "spark.sql.adaptive.enabled": False}
    )
    assert_rows_equal(
        asset_segments(no_aqe_session, any_source), collect_sorted_rows(segments_df)
    )


def test_anomaly_scores_cover_all_snapshots_and_flag_bad_ticks(
    spark, sample, odd_source
):
    scores_df = snapshot_anomaly_scores(spark, sample)
    bad_ticks_df = scores_df.join(
        bad_price_ticks(spark, sample).where("reason <> 'missing'"),
        ["asset_id", "snapshot_ts"],
    )
    assert (
        np.mean(
            collect_sorted_rows(
                bad_ticks_df.selectExpr("is_anomaly AND cause = 'price'")
            )
        )
        > 0.95
    )
    assert np.mean(collect_sorted_rows(scores_df, "is_anomaly")) < 0.03

    edge_case_scores = np.array(
        collect_sorted_rows(snapshot_anomaly_scores(spark, odd_source), "score"), float
    )
    assert (
        len(edge_case_scores) == len(read_stored_rows(odd_source, PRICE_FACT))
        and np.isfinite(edge_case_scores).all()
    )


def test_multivariate_outlier_has_highest_anomaly_score(spark, source):
    returns = np.random.default_rng(3).normal(0, 0.02, 300)
    rows = [
        (1.0, math.exp(10 + 20 * daily_return), daily_return)
        for daily_return in returns
    ]
    rows[100] = (1.0, math.exp(10 - 20 * 0.03), 0.03)
    write_daily_snapshots(source, "crypto", {1: rows})
    _, snapshot_ts = max(
        collect_sorted_rows(
            snapshot_anomaly_scores(spark, source), "score", "snapshot_ts"
        )
    )
    assert snapshot_ts == at("01-01 20:00") + timedelta(100)


def test_regimes_detect_injected_high_volatility_period(spark, source, odd_source):
    rng = np.random.default_rng(4)
    scales = np.r_[np.ones(30), np.full(15, 4.0), np.ones(25)]
    market_returns = rng.normal(0, 0.005, len(scales))
    returns = scales * (market_returns + rng.normal(0, 0.01, (25, len(scales))))
    volumes = 1e6 * scales * rng.lognormal(size=returns.shape)
    series = {
        asset_id: [
            (1.0, *measures) for measures in zip(volumes[asset_id], returns[asset_id])
        ]
        for asset_id in range(25)
    }
    write_daily_snapshots(source, "stock", series)
    labels = [
        regime
        for _, regime in collect_sorted_rows(
            market_regimes(spark, source), "price_date", "regime"
        )
    ]
    assert labels == ["turbulent" if scale > 1 else "calm" for scale in scales]
    assert all(
        0 <= prob <= 1
        for (prob,) in collect_sorted_rows(
            market_regimes(spark, odd_source), "turbulent_probability"
        )
    )


def test_adjusts_splits_without_treating_crashes_or_bad_ticks_as_splits(spark, source):
    returns = np.random.default_rng(5).normal(0, 0.01, 30)
    returns[0], returns[25] = 0.0, -0.5
    true_prices = 100 * np.cumprod(1 + returns)
    days = np.arange(30)
    price_factors = {
        1: np.where(days < 10, 4.0, 1.0),
        2: np.where(days < 5, 1.5, 1.0) * np.where(days < 28, 0.1, 1.0),
        3: np.where(np.isin(days, [0, 12, 29]), 10.0, 1.0),
    }
    series = {
        asset_id: list(zip(true_prices * factor, np.ones(30), returns))
        for asset_id, factor in price_factors.items()
    }
    write_daily_snapshots(source, "stock", series)

    adjusted_df = split_adjusted_comparison(spark, source)
    splits_df = share_splits(spark, source).drop("symbol")
    assert_rows_equal(
        splits_df,
        [
            (1, date(2024, 1, 11), 4.0),
            (2, date(2024, 1, 6), 1.5),
            (2, date(2024, 1, 29), 0.1),
        ],
    )
    expected = [
        (asset_id, price, price) for asset_id in price_factors for price in true_prices
    ]
    assert_rows_equal(
        adjusted_df.select("asset_id", "adjusted_close", "value"), expected
    )
    assert_rows_equal(adjusted_df.where("repaired").select("asset_id"), [(3,)] * 3)


def test_price_drop_is_split_only_if_reported_returns_do_not_explain_it(spark, source):
    def build_drop_series(final_close, drop_close, drop_return):
        return (
            [(100.0, 1.0, 0.0)] * 8
            + [(drop_close, 1.0, drop_return)]
            + [(final_close, 1.0, 0.0)] * 8
        )

    drops = {
        1: (50.0, math.nan, -0.5),
        2: (70.0, 70.0, None),
        3: (75.0, 75.0, 0.0),
        4: (80.0, 80.0, 0.0),
    }
    write_daily_snapshots(
        source,
        "stock",
        {key: build_drop_series(*drop) for key, drop in drops.items()}
        | {5: build_drop_series(*drops[2])[:9]},
    )
    append_parquet_file(source, ASSET_DIM, [(6, "stock", "GAP")])
    closes_with_gap = [
        (day, 100.0 if day < 8 else 50.0) for day in range(17) if day not in (7, 8, 9)
    ]
    append_parquet_file(
        source,
        PRICE_FACT,
        [
            (6, at("01-01 20:00") + timedelta(day), close, 1.0, 1.0, 0.0)
            for day, close in closes_with_gap
        ],
    )

    by_asset = split_adjusted_comparison(spark, source).groupBy("asset_id")
    summary_df = by_asset.agg(
        max_by("value", "price_date"), F.max("split_ratio"), bool_or("uncertain")
    )
    expected_adjusted = [(3, 100.0, 4 / 3, False), (4, 100.0, 5 / 4, False)]
    expected_unadjusted = [
        (1, 50.0, None, False),
        (2, 70.0, None, True),
        (5, 70.0, None, False),
        (6, 50.0, None, True),
    ]
    assert_rows_equal(summary_df, expected_adjusted + expected_unadjusted)


def test_adjusted_prices_track_reported_returns_where_raw_prices_diverge(
    spark, sample, odd_source
):
    adjusted = (
        split_adjusted_comparison(spark, sample)
        .toPandas()
        .set_index(["asset_id", "price_date"])
        .sort_index()
    )
    reported_returns = (
        query_daily_returns(sample).set_index(["asset_id", "price_date"]).return_1d
    )
    implied_returns = (
        adjusted[["close_price", "value"]].groupby("asset_id").pct_change()
    )
    assert (implied_returns.close_price - reported_returns).abs().max() > 0.7
    assert (implied_returns.value - reported_returns).abs().max() < 0.3
    assert np.isfinite(
        collect_sorted_rows(split_adjusted_comparison(spark, odd_source), "value")
    ).all()
