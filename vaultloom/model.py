"""The data model: entities, the tables that hold them, and runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

RUN_ID = "dataflow_id"
RUN_TIME = "dataflow_dttm"
SOURCE = "source_system_dk"
HUB_KEY = "hub_key"
HASHDIFF = "hashdiff_key"
ACTUAL = "actual_flg"
DELETED = "delete_flg"
VALID_FROM = "valid_from_dttm"
VALID_TO = "valid_to_dttm"

# Extra column recording the change a load applied to a row; null for unchanged rows.
CHANGE_TYPE = "row_change"

# Sentinel dates: the start of the ghost interval before a master's first version, and the end of an open interval.
GHOST_START = datetime(1960, 1, 1)
OPEN_END = datetime(5999, 1, 1)
IS_OPEN = f"{VALID_TO} = TIMESTAMP_NTZ '{OPEN_END}'"

AUDIT_COLUMNS_SCHEMA = f"{RUN_ID} string, {RUN_TIME} timestamp_ntz"
INTERVAL = f"{VALID_FROM} timestamp_ntz, {VALID_TO} timestamp_ntz"


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to naive UTC, the representation used in all tables."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC).replace(tzinfo=None)
    )


@dataclass(frozen=True)
class Table:
    """A named, flat table with a declared schema in Spark DDL.

    Its files are partitioned by ``partition_by``, a column or a SQL condition.
    """

    name: str
    schema: str
    partition_by: str | None = None
    file_format: str = "parquet"

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(field.split(maxsplit=1) for field in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def partition_type(self) -> str:
        return self.types.get(self.partition_by, "boolean")


@dataclass(frozen=True)
class Run:
    """One execution of a flow: its id and its logical time, stored as naive UTC."""

    run_id: str
    execution_date: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "execution_date", to_naive_utc(self.execution_date))


@dataclass(frozen=True)
class Attribute:
    """A descriptive column: its name at the source, its type, and its names in the warehouse.

    A leading plus sign is stripped from ``number_like`` strings when they are staged from CSV files.
    """

    name: str
    type: str
    in_satellite: str
    in_dimension: str
    number_like: bool = False


@dataclass(frozen=True)
class Entity:
    """A business entity, from which the names and schemas of all its tables are derived.

    ``attributes`` are hashed in the order given. The same-as link treats two records as duplicates
    when they match on all attributes named in ``identity``. If set, ``null_token`` is hashed in
    place of a null attribute, which otherwise makes the whole hashdiff null.
    """

    name: str
    attributes: tuple[Attribute, ...]
    identity: tuple[str, ...]
    id_type: str = "bigint"
    null_token: str | None = None

    @property
    def key(self) -> str:
        """Key column: the business id in the hub, hash key in satellites, master key in the link and downstream."""
        return f"{self.name}_rk"

    @property
    def member(self) -> str:
        return f"x_{self.key}"

    @property
    def pointer(self) -> str:
        return f"{self.name}_sat_vf_dttm"

    @property
    def source_attributes(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def satellite_attributes(self) -> list[str]:
        return [attribute.in_satellite for attribute in self.attributes]

    @property
    def dimension_attributes(self) -> list[str]:
        return [attribute.in_dimension for attribute in self.attributes]

    @property
    def satellite_identity(self) -> list[str]:
        return [a.in_satellite for a in self.attributes if a.name in self.identity]

    @property
    def source_to_satellite(self) -> dict[str, str]:
        return {a.name: a.in_satellite for a in self.attributes}

    @property
    def satellite_to_source(self) -> dict[str, str]:
        return {a.in_satellite: a.name for a in self.attributes}

    @property
    def satellite_to_dimension(self) -> dict[str, str]:
        return {a.in_satellite: a.in_dimension for a in self.attributes}

    @property
    def record_schema(self) -> str:
        """Schema of a source record: source key, business id and attributes."""
        return f"oid bigint, id {self.id_type}, {self.typed(self.source_attributes)}"

    def typed(self, names: list[str]) -> str:
        """Return DDL for the attributes, using the given column names."""
        return ", ".join(
            f"{name} {a.type}" for name, a in zip(names, self.attributes, strict=True)
        )

    def table(self, suffix: str, schema: str, **options: str) -> Table:
        return Table(f"{self.name}_{suffix}", schema, **options)

    @property
    def source(self) -> Table:
        attributes = self.typed(self.source_attributes)
        return self.table(
            "source", f"id {self.id_type}, {attributes}, source_table string"
        )

    @property
    def staging(self) -> Table:
        """The staging table, which retains every ingested snapshot."""
        schema = f"execution_date timestamp_ntz, {self.record_schema}"
        return self.table("ods", schema, partition_by="execution_date")

    @property
    def snapshot(self) -> Table:
        """The snapshot being loaded, hashed once for all loads that read it."""
        return self.table(
            "ods_cut", f"{self.staging.schema}, {self.key} string, {HASHDIFF} string"
        )

    @property
    def hub(self) -> Table:
        schema = f"{AUDIT_COLUMNS_SCHEMA}, {SOURCE} bigint, {self.key} {self.id_type}, {HUB_KEY} string"
        return self.table("hub", schema)

    @property
    def satellite(self) -> Table:
        schema = (
            f"{AUDIT_COLUMNS_SCHEMA}, {SOURCE} bigint, {self.key} string, {VALID_FROM} timestamp_ntz, "
            f"{HASHDIFF} string, {ACTUAL} int, {DELETED} int, {self.typed(self.satellite_attributes)}"
        )
        return self.table("sat", schema, partition_by=ACTUAL)

    @property
    def effectivity(self) -> Table:
        schema = (
            f"{AUDIT_COLUMNS_SCHEMA}, {HASHDIFF} string, {self.key} string, {DELETED} int, {ACTUAL} int, "
            f"{SOURCE} bigint, {VALID_FROM} timestamp_ntz"
        )
        return self.table("eff_sat", schema, partition_by=ACTUAL)

    @property
    def same_as(self) -> Table:
        return self.table(
            "same_as",
            f"{AUDIT_COLUMNS_SCHEMA}, {self.key} string, {self.member} string",
        )

    @property
    def pit(self) -> Table:
        schema = f"{AUDIT_COLUMNS_SCHEMA}, {self.key} string, {INTERVAL}, {self.pointer} timestamp_ntz"
        return self.table("pit", schema, partition_by=IS_OPEN)

    @property
    def dimension(self) -> Table:
        schema = f"{AUDIT_COLUMNS_SCHEMA}, {self.key} string, {INTERVAL}, {self.typed(self.dimension_attributes)}"
        return self.table("dim", schema, partition_by=IS_OPEN)

    @property
    def vault(self) -> tuple[Table, ...]:
        """The six vault tables, in loading order."""
        return (
            self.hub,
            self.satellite,
            self.effectivity,
            self.same_as,
            self.pit,
            self.dimension,
        )


# Column names match existing warehouses. Despite its name, client_city_dt holds the birthday.
CLIENT = Entity(
    name="client",
    attributes=(
        Attribute("name", "string", "client_name_desc", "client_name_desc"),
        Attribute(
            "phone",
            "string",
            "client_phone_desc",
            "client_phone_desc",
            number_like=True,
        ),
        Attribute("city", "string", "client_city_desc", "client_city_desc"),
        Attribute("birthday", "date", "client_city_dt", "client_birthday_dt"),
        Attribute("age", "int", "client_age_cnt", "client_age_cnt"),
    ),
    identity=("name", "phone"),
)

SOURCE_TABLES = Table("source_tables", "oid bigint, source_table string")
LOAD_RUNS = Table(
    "load_runs",
    "run_id string, execution_date timestamp_ntz, source_n string, started_at timestamp_ntz",
)
CURRENT_RUN = Table("current_run", "run_id string, execution_date timestamp_ntz")
FLOW_RUNS = Table(
    "flow_runs", "run_id string, execution_date timestamp_ntz, source_n string"
)

VAULT_FLOW = "vault"
CSV_FLOW = "csv"
