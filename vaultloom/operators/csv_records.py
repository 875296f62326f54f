"""Validate and parse CSV lines, one record per line.

Spark's CSV reader repairs stray quotes and is lenient about numbers and dates, so it cannot detect
truncated records. Lines are therefore split and cast here, using the entity's declared schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.model import CLIENT, Entity, Table

# Field values treated as null, whether quoted or not.
NULL_VALUES = ("", "NA")

# A field is either unquoted, with no quotes or commas, or quoted, with inner quotes escaped by doubling.
PLAIN = r'[^",]*+'
ENCLOSED = r'[^"]*+(?:""[^"]*+)*+'
VALID_LINE_PATTERN = rf'\A(?:(?:"{ENCLOSED}"|{PLAIN}),)*+\z'
FIELD_CONTENT_PATTERN = rf'"?((?<="){ENCLOSED}|{PLAIN})"?,'

# Required format per type; a value must also cast successfully.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    extracted_fields = F.when(
        terminated_line.rlike(VALID_LINE_PATTERN),
        F.regexp_extract_all(terminated_line, F.lit(FIELD_CONTENT_PATTERN)),
    )
    return F.when(line.contains('"'), extracted_fields).otherwise(F.split(line, ","))


def _cast_field_sql(field: str, type_: str) -> str:
    """Return SQL that casts a field to ``type_``, yielding null for null markers and invalid values."""
    if type_ == "string":
        return f"""if({field} IN {NULL_VALUES}, NULL, replace({field}, '""', '"'))"""
    return rf"if({field} RLIKE r'\A{TYPE_PATTERNS.get(type_, '.+')}\z', try_cast({field} AS {type_}), NULL)"


def parse_lines(lines: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Parse ``line_text`` into typed columns and add a rejection ``reason``, which is null for valid lines.

    The reason is ``fields`` for bad quoting or a wrong field count, or else the name of the first
    column with an invalid value. Empty lines and headers are dropped wherever they appear.
    """
    types = Table("record", entity.record_schema).types
    fields = {name: f"get(fields, {position})" for position, name in enumerate(types)}
    values_sql = ", ".join(
        f"{_cast_field_sql(fields[name], type_)} AS {name}"
        for name, type_ in types.items()
    )
    type_checks_sql = " ".join(
        f"WHEN {name} IS NULL AND {fields[name]} NOT IN {NULL_VALUES} THEN '{name}'"
        for name, type_ in types.items()
        if type_ != "string"
    )
    line = F.col("line_text")
    # Generators (explode, inline) stop Spark from copying the parsing expressions into every filter on them.
    return (
        lines.filter(~line.isin("", ",".join(types)))
        .withColumn("fields", F.explode(F.array(_split_fields(line))))
        .selectExpr("*", f"inline(array(struct({values_sql})))")
        .withColumn(
            "reason",
            F.expr(
                f"CASE WHEN NOT array_size(fields) <=> {len(types)} THEN 'fields' {type_checks_sql} END"
            ),
        )
        .drop("fields")
    )


def parse_valid_records(lines: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    return (
        parse_lines(lines, entity).filter("reason IS NULL").drop("reason", "line_text")
    )


def find_invalid_lines(lines: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    return (
        parse_lines(lines, entity)
        .filter("reason IS NOT NULL")
        .select(*lines.columns, "reason")
    )


def strip_plus_signs(records: DataFrame, entity: Entity = CLIENT) -> DataFrame:
    """Strip the leading plus from numeric values of ``number_like`` attributes: '+7999' becomes '7999'."""
    number_like_cols = [
        attribute.name for attribute in entity.attributes if attribute.number_like
    ]
    return records.withColumns(
        {
            name: F.regexp_replace(name, r"\A\+(?=[0-9]+\z)", "")
            for name in number_like_cols
        }
    )
