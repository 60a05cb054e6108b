"""Unsupervised detection of transactions that deviate from their card's other transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    desc,
    greatest,
    lit,
    ln,
    log1p,
    rint,
    when,
)

from cardrisk.models import features
from cardrisk.operators.joins import lookup
from cardrisk.operators.ordering import add_global_row_number, rank_top_n
from cardrisk.sources.scratch import materialize

# Card profiles are smoothed toward the portfolio average, weighted as this many transactions.
_PRIOR_WEIGHT = 10
_MIN_VARIANCE = 0.01
_DAY_PARTS = 8


def score_anomalies(
    transactions: DataFrame,
    cards: DataFrame,
    cardholders: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Add ``anomaly_score`` and its largest contributor, ``main_reason``.

    The score sums the surprisal, in nats, of a transaction's amount and categorical features,
    given the card's other transactions. For cards with little history, the portfolio-wide prior
    dominates. Each card's profile is one row of sums, regardless of its transaction volume.
    """
    categoricals = {
        "place": (features.is_out_of_state(), features.TERNARY_CARDINALITY),
        "time_of_day": (features.day_part(_DAY_PARTS), _DAY_PARTS),
        "entry_method": (features.entry_method(), features.ENTRY_METHOD_CARDINALITY),
        "terminal_error": (F.col("error_flag").cast("int"), 2),
    }
    log_amount = log1p(F.abs("amount"))
    summands = {"txns": lit(1), "sizes": log_amount, "squares": log_amount * log_amount}
    for feature, (_, cardinality) in categoricals.items():
        summands |= {
            f"{feature}_{i}": (F.col(feature) == i).cast("int")
            for i in range(cardinality)
        }
    feature_cols = {feature: col for feature, (col, _) in categoricals.items()}

    enriched = features.with_merchant(transactions, merchants)
    enriched = materialize(
        enriched.select(*transactions.columns, "merchant_state"), compact=True
    )
    location_counts = _card_location_counts(enriched, cards, cardholders)
    sums = (
        F.sum(summand).alias(name)
        for name, summand in summands.items()
        if name not in location_counts.columns
    )
    featurized = enriched.withColumns(
        {name: col for name, col in feature_cols.items() if name != "place"}
    )
    profiles = materialize(
        featurized.groupBy("card_id").agg(*sums).join(location_counts, "card_id")
    )
    prior = profiles.agg(
        *((F.sum(name) / F.sum("txns")).alias(name) for name in summands)
    ).first()
    smoothed = {
        name: F.col(name) + _PRIOR_WEIGHT * (prior[name] or 0) for name in summands
    }

    # Use leave-one-out statistics so that a transaction cannot mask its own anomaly.
    loo_count = smoothed["txns"] - 1
    mean = (smoothed["sizes"] - log_amount) / loo_count
    variance = (smoothed["squares"] - log_amount * log_amount) / loo_count - mean * mean
    surprisals = {
        "amount": (log_amount - mean) ** 2
        / (2 * greatest(variance, lit(_MIN_VARIANCE)))
    }
    for feature, (_, cardinality) in categoricals.items():
        value_count = array(*(smoothed[f"{feature}_{i}"] for i in range(cardinality)))[
            F.col(feature)
        ]
        surprisals[feature] = -ln((value_count - 1) / loo_count)
    return (
        lookup(enriched, profiles, "card_id")
        .withColumns(feature_cols)
        .select(
            *transactions.columns,
            *(col.alias(f"by_{name}") for name, col in surprisals.items()),
        )
        .select(*transactions.columns, *_score_and_reason(list(surprisals)))
    )


def unusual_transactions(
    transactions: DataFrame,
    cards: DataFrame,
    cardholders: DataFrame,
    merchants: DataFrame,
    n: int | None = None,
) -> DataFrame:
    """Return all transactions, or the top ``n``, with ``anomaly_rank`` by descending score."""
    scored = score_anomalies(transactions, cards, cardholders, merchants)
    order = [desc("anomaly_score"), asc("transaction_id")]
    if n is None:
        # Sampling range partition bounds recomputes the scores, but avoids materializing all rows.
        ranked = add_global_row_number(scored, order, "anomaly_rank", compact=True)
    else:
        ranked = rank_top_n(scored, order, n, "anomaly_rank")
    return ranked.select(F.col("anomaly_rank").cast("bigint"), *scored.columns)


def _card_location_counts(
    transactions: DataFrame, cards: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Return each card's ``home_state`` and transaction count per ``is_out_of_state`` value.

    Only pre-aggregated counts are joined to the cards. Individual transactions get ``home_state``
    later, from the profile join.
    """
    home_states = cardholders.select("customer_id", F.col("state").alias("home_state"))
    card_states = lookup(
        cards.select("card_id", "customer_id"),
        home_states,
        "customer_id",
        "left",
        "card_id",
    )
    state_counts = (
        transactions.groupBy("card_id", "merchant_state")
        .count()
        .join(card_states, "card_id", "left")
    )
    count_exprs = (
        F.sum((features.is_out_of_state() == i).cast("int") * F.col("count")).alias(
            f"place_{i}"
        )
        for i in range(features.TERNARY_CARDINALITY)
    )
    return state_counts.groupBy("card_id", "home_state").agg(*count_exprs)


def _score_and_reason(reasons: list[str]) -> list[Column]:
    components = {reason: F.col(f"by_{reason}") for reason in reasons}
    largest = greatest(*components.values())
    # Round to six decimals so that floating-point summation order across tasks can't reorder ties.
    score = rint(sum(components.values()) * 1e6) / 1e6
    main_reason = coalesce(
        *(when(col == largest, reason) for reason, col in components.items())
    )
    return [score.alias("anomaly_score"), main_reason.alias("main_reason")]
