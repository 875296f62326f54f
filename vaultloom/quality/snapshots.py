"""Data quality checks on staged rows before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import SEPARATOR
from vaultloom.functions.rows import all_not_null, first_matching_label
from vaultloom.model import CLIENT, Entity
from vaultloom.operators.relational import lookup_join
from vaultloom.operators.staging import RECORD_KEY, drop_null_ids

SNAPSHOT_RECORD_KEY = ["execution_date", *RECORD_KEY]


def repeated_records(staged_df: DataFrame) -> DataFrame:
    """Return the record keys that are duplicated within a snapshot."""
    return (
        drop_null_ids(staged_df)
        .groupBy(*SNAPSHOT_RECORD_KEY)
        .agg(F.expr("count(*) > 1 AS repeated"))
        .filter("repeated")
    )


def with_rejection_reason(
    staged_df: DataFrame, duplicate_keys: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Add the first ``reason`` the loads would drop, duplicate or misclassify a row, or null if it is valid."""
    string_columns = [
        attribute.name for attribute in entity.attributes if attribute.type == "string"
    ]
    reason = first_matching_label(
        {
            "null_id": F.col("id").isNull(),
            "repeated_key": F.col("repeated"),
            "unmatchable": ~all_not_null(entity.identity),
            "null_hashdiff": ~all_not_null(entity.source_attributes),
            "separator": F.concat_ws("", *string_columns).contains(SEPARATOR),
        }
    )
    return lookup_join(staged_df, duplicate_keys, SNAPSHOT_RECORD_KEY).select(
        *staged_df.columns, reason.alias("reason")
    )


def profile_columns(staged_df: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Profile each column per snapshot and source: row, null and distinct counts, the count of the
    most frequent value and the maximum string length."""
    column_types = {
        "id": entity.id_type,
        **{attribute.name: attribute.type for attribute in entity.attributes},
    }
    string_df = staged_df.select(
        "execution_date", "oid", *[F.col(name).cast("string") for name in column_types]
    )
    values = string_df.unpivot(
        ["execution_date", "oid"], list(column_types), "column_name", "value"
    )
    value_counts = values.groupBy(*values.columns).agg(F.count("*").alias("rows"))
    is_string = F.col("column_name").isin(
        [name for name, type_ in column_types.items() if type_ == "string"]
    )
    return value_counts.groupBy("execution_date", "oid", "column_name").agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(if(value IS NULL, rows, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(if(value IS NULL, 0, rows)) AS top_count"),
        F.max(F.when(is_string, F.length("value"))).alias("max_length"),
    )
