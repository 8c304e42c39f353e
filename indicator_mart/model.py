"""Data model shared by all jobs: keys, column limits, sheet layout and indicator names."""

from dataclasses import dataclass

# A batch is one published file, and is fetched, accepted, rejected or replaced as a unit.
BATCH_KEY = ["service", "source_year"]
STORED_BATCH_KEY = ["service_id", "source_year"]

# Identifies one measurement. Reruns and revisions can deliver or store it multiple times.
OBSERVATION_KEY = ["service", "group_name", "indicator", "period"]
STORED_OBSERVATION_KEY = ["service_id", "group_id", "period_id", "indicator"]

VALUE_TYPE = "decimal(20,3)"
REPORT_VALUE_TYPE = "decimal(20,2)"

# Maximum name lengths allowed in the mart, in code points.
MAX_NAME_LENGTHS = {"service": 50, "group_name": 100, "indicator": 200}

# Indicator names as the publisher spells them. The report includes every name containing the phrase.
RESOLUTION_PHRASE = "Resolvidas em 5 dias úteis"
RESOLUTION_RATE = "Taxa de Resolvidas em 5 dias úteis"
COMPLAINTS = "Total de Queixas"
ACTIVE_LINES = "Linhas Ativas"
REOPENED_SHARE = "Fração de Casos Reabertos"

# Default groups for the report columns; callers can override them.
NATIONAL_GROUP_NAMES = (
    "ALVURA",
    "BRELIXO",
    "CANDEVO",
    "DUVRAL",
    "ELZORA",
    "FERVANO",
    "GAVRUM",
    "JORVELI",
    "MIRZEL",
    "OLVUNA",
    "TEZUVA",
)


@dataclass(frozen=True)
class SheetLayout:
    """The header row, id headers and missing-value markers of a published sheet."""

    header_row: int = 8
    group_header: str = "GRUPO ECONÔMICO"
    indicator_header: str = "VARIÁVEL"
    missing_markers: tuple[str, ...] = ("NA", "N/A", "#N/A", "NaN", "null")


DEFAULT_LAYOUT = SheetLayout()


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its surrogate key and natural key."""

    table: str
    id: str
    key: str


SERVICE_DIM = Dimension("dim_service", "service_id", "service")
GROUP_DIM = Dimension("dim_group", "group_id", "group_name")
PERIOD_DIM = Dimension("dim_period", "period_id", "period")
DIMENSIONS = (SERVICE_DIM, GROUP_DIM, PERIOD_DIM)
FACT_TABLE = "fact_indicator"

# The star schema tables in their required write order: dimensions first.
MART_COLUMNS = {
    SERVICE_DIM.table: {"service_id": "bigint", "service": "string"},
    GROUP_DIM.table: {"group_id": "bigint", "group_name": "string"},
    PERIOD_DIM.table: {
        "period_id": "bigint",
        "year": "int",
        "month": "int",
        "period": "date",
    },
    FACT_TABLE: {
        "fact_id": "bigint",
        "service_id": "bigint",
        "group_id": "bigint",
        "period_id": "bigint",
        "indicator": "string",
        "value": VALUE_TYPE,
        "source_year": "int",
    },
}


def mart_schema(table: str) -> str:
    """Return the schema of a mart table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in MART_COLUMNS[table].items()
    )
