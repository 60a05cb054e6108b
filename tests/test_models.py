"""Tests that evaluate the models on held-out data."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, ln

from cardrisk.errors import MissingInputError
from cardrisk.models import anomalies, fraud_score, segments, triage
from cardrisk.plans import models, streams
from cardrisk.plans.trial import create_scratch_store
from cardrisk.schema import ALERTS, CARDHOLDERS, CARDS, MERCHANTS, TRANSACTIONS
from cardrisk.sources.store import Snapshot
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import (
    after,
    connect_duckdb,
    make_df,
    collect_sorted,
    make_store,
    values,
)


def compute_pairwise_auc(labelled_scores):
    """Return ROC AUC: the probability that a positive outranks a negative, with ties as 0.5."""
    labels, scores = map(np.array, zip(*labelled_scores))
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_fraud_scores_meet_auc_and_calibration_thresholds(spark, medium_dir):
    scored = values(
        models.fraud_score_model(spark, medium_dir), "is_fraud", "fraud_score"
    )
    holdout = connect_duckdb(medium_dir).sql("""FROM card_transactions
           QUALIFY txn_timestamp >= max(txn_timestamp) OVER () - INTERVAL 90 DAY""")
    assert len(scored) == len(holdout.fetchall())
    assert compute_pairwise_auc(scored) > 0.85
    fraud_rate, mean_score = np.mean(scored, axis=0)
    assert fraud_rate / 2 < mean_score < fraud_rate * 2


def test_holdout_labels_and_decisions_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(flip):
        tables = generate_edge_case_rows(seed=2)
        for row in tables[TRANSACTIONS]:
            row["is_fraud"] ^= flip and row["txn_timestamp"] > after(days=270)
        for row in tables[ALERTS]:
            if (
                flip
                and row["created_at"] > after(days=270)
                and row["alert_status"] != "open"
            ):
                row["alert_status"] = "CONFIRMED"
        data_dir = write_tables(tmp_path_factory.mktemp("labels"), tables)
        fraud_scores = values(
            models.fraud_score_model(spark, data_dir), "transaction_id", "fraud_score"
        )
        alert_scores = values(
            models.alert_triage_model(spark, data_dir), "alert_id", "confirm_score"
        )
        return [score for _, score in sorted(fraud_scores) + sorted(alert_scores)]

    assert compute_scores(flip=True) == pytest.approx(compute_scores(flip=False))


def test_saved_model_scores_unlabelled_transactions(spark, small_dir):
    store = create_scratch_store(spark, small_dir)
    unseen_row = {"card_id": -1, "merchant_id": -1, "use_chip": None}
    suspicious_row = unseen_row | {
        "amount": 700,
        "txn_timestamp": after(hours=-9),
        "error_flag": True,
    }
    unlabelled_df = make_df(spark, TRANSACTIONS, unseen_row, suspicious_row).drop(
        "is_fraud"
    )
    with pytest.raises(MissingInputError):
        fraud_score.score(store.snapshot(), unlabelled_df)
    with store.commit() as draft:
        fraud_score.train(draft, draft.transactions)
    scored_df = fraud_score.score(Snapshot.open(spark, store.root), unlabelled_df)
    low_score, high_score = values(scored_df.orderBy("transaction_id"), "fraud_score")
    assert 0 < low_score < high_score < 1


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([False], 0), ([True, True], 1)]
)
def test_score_falls_back_to_fraud_rate_without_both_classes(
    spark, tmp_path, labels, score
):
    with make_store(
        spark, tmp_path, [{"is_fraud": label} for label in labels]
    ).commit() as draft:
        fraud_score.train(draft, draft.transactions)
    scored_df = fraud_score.score(draft, make_df(spark, TRANSACTIONS, {}))
    assert values(scored_df, "fraud_score") == [score]


def test_triage_meets_auc_threshold_on_holdout(spark, medium_dir):
    reviewed_df = models.alert_triage_model(spark, medium_dir).filter(
        "alert_status <> 'OPEN'"
    )
    scored = values(reviewed_df, col("alert_status") == "CONFIRMED", "confirm_score")
    assert compute_pairwise_auc(scored) > 0.65


def test_triage_returns_neutral_score_without_both_classes(spark):
    alerts_df = make_df(
        spark, ALERTS, {"alert_status": "CONFIRMED"}, {}, {"transaction_id": 9}
    )
    input_dfs = (
        make_df(spark, table, {}) for table in (TRANSACTIONS, CARDS, MERCHANTS)
    )
    scored_df = triage.triage_alerts(alerts_df, *input_dfs, cut=after(days=1))
    assert values(scored_df, "alert_id", "confirm_score") == [(2, 0.5)]


@pytest.mark.parametrize("size", ["small_dir", "medium_dir"])
def test_segments_are_compact_and_converged(spark, request, size):
    customers_df = models.customer_segments(spark, request.getfixturevalue(size))
    feature_cols = ln("purchases"), ln("mean_amount"), "online_share"
    matrix = np.array(values(customers_df, *feature_cols, "segment"))
    points, labels = matrix[:, :3], matrix[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.6 * (points**2).sum()
    )
    assert sum(values(segments.segment_report(customers_df), "customers")) == len(
        labels
    )


@pytest.mark.parametrize(("amounts", "groups"), [([7, 7, 7], 1), ([7, 7, 900], 2)])
def test_customers_with_identical_features_share_segment(spark, amounts, groups):
    purchases = (
        {"card_id": n, "amount": amount} for n, amount in enumerate(amounts, 1)
    )
    segments_df = segments.customer_segments(
        make_df(spark, TRANSACTIONS, *purchases),
        make_df(spark, CARDS, *({"customer_id": n} for n in (1, 2, 3))),
        make_df(spark, CARDHOLDERS, {}, {}, {}),
    )
    assert len(set(values(segments_df, "segment"))) == len(
        set(values(segments_df, "mean_amount", "segment"))
    )
    assert len(set(values(segments_df, "segment"))) == groups


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_dir):
    snapshot = Snapshot.open(spark, medium_dir)
    transactions_df = snapshot.transactions.withColumnRenamed("is_fraud", "truth")
    input_dfs = (
        transactions_df,
        snapshot.cards,
        snapshot.cardholders,
        snapshot.merchants,
    )
    scored = values(anomalies.score_anomalies(*input_dfs), "truth", "anomaly_score")
    assert len(scored) == transactions_df.count()
    assert compute_pairwise_auc(scored[::5]) > 0.75
    top_anomalies = values(
        anomalies.unusual_transactions(*input_dfs, n=200), "anomaly_rank", "truth"
    )
    assert [rank for rank, _ in top_anomalies] == list(range(1, 201))
    assert np.mean([label for _, label in top_anomalies]) > 8 * np.mean(
        [label for label, _ in scored]
    )


def test_anomalies_use_per_card_baseline(spark, as_if_large):
    baseline_rows = [{"card_id": 1, "amount": 5}] * 40 + [
        {"card_id": 2, "amount": 900}
    ] * 40
    transactions_df = make_df(
        spark, TRANSACTIONS, *baseline_rows, {"card_id": 1, "amount": 900}
    )
    dimension_dfs = [
        make_df(spark, table, {}) for table in (CARDS, CARDHOLDERS, MERCHANTS)
    ]
    top_df = anomalies.unusual_transactions(transactions_df, *dimension_dfs, n=1)
    assert values(top_df, "transaction_id", "main_reason") == [(81, "amount")]
    all_ranked_df = anomalies.unusual_transactions(transactions_df, *dimension_dfs)
    ranked = collect_sorted(all_ranked_df, "anomaly_rank", "transaction_id")
    assert ranked[0] == (1, 81) and [rank for rank, _ in ranked] == list(range(1, 82))


def test_streaming_fraud_scores_meet_auc_threshold(spark, medium_dir):
    scored = values(
        streams.stream_fraud_scores(spark, medium_dir), "is_fraud", "fraud_score"
    )
    assert compute_pairwise_auc(scored) >= 0.78


@pytest.mark.parametrize(
    "plan",
    [
        models.fraud_score_model,
        models.alert_triage_model,
        models.customer_segments,
        models.unusual_transactions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []


def test_anomaly_ranking_materializes_transactions_only_twice(spark, monkeypatch):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        original_parquet(writer, path, **options)
        written_dfs.append(spark.read.parquet(path))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    transactions_df = make_df(spark, TRANSACTIONS, *[{}] * 20, {"merchant_id": 2})
    merchants_df = make_df(spark, MERCHANTS, {}, {"merchant_state": "ZZ"})
    account_dfs = make_df(spark, CARDS, {}), make_df(spark, CARDHOLDERS, {})
    top_df = anomalies.unusual_transactions(
        transactions_df, *account_dfs, merchants_df
    ).filter("anomaly_rank = 1")
    assert values(top_df, "transaction_id", "main_reason") == [(21, "place")]
    assert sum("transaction_id" in df.columns for df in written_dfs) == 2
