"""Cluster accounts by transaction behaviour using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    sqrt,
    stddev_pop,
)

from countinghouse.functions.ledger import is_credit, is_posted
from countinghouse.functions.money import safe_divide
from countinghouse.parameters import validate_int
from countinghouse.plans.ledger import select_unique_transactions
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import MaterializedTable, save

FEATURE_COLUMNS = ("log_count", "log_mean", "deposit_share", "transfer_share")
ACCOUNTS_PER_TASK = 200_000
MIN_TASKS = 4


def account_behaviour_clusters(bank: Bank, k: int = 5) -> DataFrame:
    """Return each account's features, ``cluster_id`` and ``distance`` from the cluster centroid.

    Clustering uses features standardized to zero mean and unit variance, so all have equal weight.
    """
    k_means = KMeans(
        k=validate_int("k", k, 2),
        predictionCol="cluster_id",
        solver="row",
        seed=0,
        maxIter=100,
        tol=0.01,
    )
    accounts = save(
        _build_account_features(bank),
        **{f"mean_{name}": avg(name) for name in FEATURE_COLUMNS},
        **{f"spread_{name}": stddev_pop(name) for name in FEATURE_COLUMNS},
    )
    if not accounts.n_rows:
        placeholder_cols = {"cluster_id": lit(0).cast("bigint"), "distance": lit(0.0)}
        return accounts.rows.withColumns(placeholder_cols)
    scaled_cols = [_standardize_feature(accounts, name) for name in FEATURE_COLUMNS]
    features_df = accounts.rows.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    # Initialization samples rows by position, so partitioning and row order must be deterministic.
    n_partitions = max(MIN_TASKS, accounts.n_rows // ACCOUNTS_PER_TASK)
    train_df = features_df.repartition(n_partitions, "account_id").sortWithinPartitions(
        "account_id"
    )
    clustered_df = k_means.fit(train_df).transform(features_df)

    centroids = clustered_df.groupBy("cluster_id").agg(
        array(*map(avg, scaled_cols)).alias("mean")
    )
    squared_distance = sum(
        (value - col("mean")[i]) ** 2 for i, value in enumerate(scaled_cols)
    )
    # Safe to broadcast: one row per cluster.
    return clustered_df.join(broadcast(centroids), "cluster_id").select(
        "account_id",
        *FEATURE_COLUMNS,
        col("cluster_id").cast("bigint"),
        sqrt(squared_distance).alias("distance"),
    )


def _build_account_features(bank: Bank) -> DataFrame:
    is_posted_positive = is_posted() & (col("amount") > 0)
    n_txns = count("*")
    return (
        select_unique_transactions(
            bank.transactions, is_posted_positive, "account_id", "txn_type", "amount"
        )
        .groupBy("account_id")
        .agg(
            log(n_txns).alias("log_count"),
            log(safe_divide(F.sum("amount"), n_txns)).alias("log_mean"),
            safe_divide(count_if(is_credit()), n_txns).alias("deposit_share"),
            safe_divide(count_if(col("txn_type") == "transfer"), n_txns).alias(
                "transfer_share"
            ),
        )
    )


def _standardize_feature(accounts: MaterializedTable, name: str) -> Column:
    mean = accounts.figures[f"mean_{name}"]
    stddev = accounts.figures[f"spread_{name}"]
    is_constant = stddev < 1e-12
    return lit(0.0) if is_constant else (col(name) - mean) / stddev
