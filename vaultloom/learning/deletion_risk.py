"""Predict which clients will be deleted from their source system.

The model is trained on point-in-time features at historical cutoffs, labeled by whether the client was
deleted in the following months. To avoid data leakage, it never uses data from after the prediction
time, nor the current-version flag, which reveals that later rows exist.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.functions.rows import is_deletion, is_present
from vaultloom.learning import classifier
from vaultloom.model import CLIENT, SOURCE, VALID_FROM
from vaultloom.operators.relational import max_row_per_group, union_by_name
from vaultloom.sources.warehouse import Warehouse

RISK_MODEL = "client_deletion_risk"

HORIZON = timedelta(days=120)

FEATURES = {
    "source": f"{SOURCE}",
    "age_band": "width_bucket(client_age_cnt, 15, 75, 6)",
    "versions": "least(versions, 3)",
    "returned": "deletions > 0",
    "quiet_months": f"least((at - {VALID_FROM}) div INTERVAL 30 DAY, 3)",
    "reachable": "client_name_desc IS NOT NULL AND client_phone_desc IS NOT NULL",
}


def client_features_as_of(satellite: DataFrame, as_of: datetime) -> DataFrame:
    """Return point-in-time features and a ``deleted_later`` label for the clients present at ``as_of``."""
    is_known = F.col(VALID_FROM) <= timestamp_literal(as_of)
    clients = max_row_per_group(
        satellite,
        [CLIENT.key],
        [
            is_known.alias("known"),
            VALID_FROM,
            is_present().alias("present"),
            SOURCE,
            *CLIENT.satellite_attributes,
        ],
        F.count_if(is_known).alias("versions"),
        F.count_if(is_known & is_deletion()).alias("deletions"),
        F.bool_or(~is_known & is_deletion()).cast("int").alias("deleted_later"),
    )
    feature_exprs = [
        f"coalesce(string({expr}), 'unknown') AS {name}"
        for name, expr in FEATURES.items()
    ]
    active_clients = clients.filter("known AND present").withColumn(
        "at", timestamp_literal(as_of)
    )
    return active_clients.selectExpr(CLIENT.key, "deleted_later", *feature_exprs)


def train_risk_model(
    warehouse: Warehouse, as_of: datetime, horizon: timedelta = HORIZON
) -> None:
    """Train and save the model on the history up to ``as_of``, split into windows of length ``horizon``."""
    satellite = warehouse.read(CLIENT.satellite)
    history_start = satellite.agg(F.min(VALID_FROM)).first()[0] or as_of
    window_ends = [
        as_of - i * horizon for i in range(max(1, (as_of - history_start) // horizon))
    ]
    training_sets = [
        client_features_as_of(
            satellite.filter(F.col(VALID_FROM) <= timestamp_literal(end)), end - horizon
        )
        for end in window_ends
    ]
    examples = union_by_name(*training_sets).withColumnRenamed("deleted_later", "label")
    classifier.save_model(
        warehouse, RISK_MODEL, classifier.train(examples, list(FEATURES))
    )


def score_risk(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the saved model's ``risk_score`` and the observed outcome for each client present at ``as_of``."""
    view = warehouse.view()
    clients = client_features_as_of(view.read(CLIENT.satellite), as_of)
    scored = classifier.score(
        classifier.load_model(view, RISK_MODEL), clients, "risk_score"
    )
    return scored.select(CLIENT.key, "deleted_later", "risk_score")
