"""Column names and schemas for the raw exports, the cleaned table and supporting tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns in the base export schema. Newer exports add the two dollar columns.
BASIC_COLUMNS = (
    "id",
    "name",
    "category",
    "main_category",
    "currency",
    "deadline",
    "goal",
    "launched",
    "pledged",
    "state",
    "backers",
    "country",
    "usd_pledged",
)
DOLLAR_COLUMNS = ("usd_goal_real", "usd_pledged_real")
CAMPAIGN_COLUMNS = (*BASIC_COLUMNS, "snapshot_year", *DOLLAR_COLUMNS)

TIME_COLUMNS = ("launched", "deadline")
AMOUNT_COLUMNS = ("goal", "pledged", "backers", "usd_pledged", *DOLLAR_COLUMNS)
TEXT_COLUMNS = ("name", "category", "main_category", "currency", "state", "country")

# Default descriptions for the data dictionary, used when no column notes are supplied.
COLUMN_DESCRIPTIONS = {
    "id": "Campaign number, the same in every export",
    "name": "Title of the campaign",
    "category": "Subcategory",
    "main_category": "Broad category that the subcategory belongs to",
    "currency": "Code of the currency in which goal and pledged are stated",
    "deadline": "When the campaign closed",
    "goal": "Sum asked for, in the campaign's currency",
    "launched": "When the campaign opened; 1970-01-01 if unknown",
    "pledged": "Sum promised, in the campaign's currency",
    "state": "How the campaign ended",
    "backers": "How many people pledged",
    "country": "Code of the creator's country",
    "usd_pledged": "The publisher's own dollar figure for pledged",
    "snapshot_year": "Year of the export that supplied the row",
    "usd_goal_real": "Sum asked for, in dollars",
    "usd_pledged_real": "Sum promised, in dollars; 0 if unknown",
}


def get_cleaned_type(name: str) -> DataType:
    """Return a column's data type after cleaning. Unknown columns remain strings."""
    if name in ("id", "snapshot_year"):
        return LongType()
    if name in TIME_COLUMNS:
        return TimestampNTZType()
    if name in AMOUNT_COLUMNS:
        return DoubleType()
    return StringType()


def order_columns(names: Iterable[str]) -> list[str]:
    """Return known columns in cleaned schema order, followed by the rest in input order."""
    names = list(names)
    known_columns = [name for name in CAMPAIGN_COLUMNS if name in names]
    return known_columns + [name for name in names if name not in CAMPAIGN_COLUMNS]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


def _build_raw_schema(*names: str) -> StructType:
    return _build_schema(
        **{name: LongType() if name == "id" else StringType() for name in names}
    )


CAMPAIGNS = _build_schema(**{name: get_cleaned_type(name) for name in CAMPAIGN_COLUMNS})

EXPORTS = {
    2016: _build_raw_schema(*BASIC_COLUMNS),
    2018: _build_raw_schema(*BASIC_COLUMNS, "usd_pledged_real", "usd_goal_real"),
}

PACKED_FILES = _build_schema(
    path=StringType(), delivered_at=TimestampNTZType(), content=BinaryType()
)

MODEL_SCORES = _build_schema(
    id=LongType(),
    model=StringType(),
    target=IntegerType(),
    prediction=IntegerType(),
    probability=DoubleType(),
    scored_at=TimestampNTZType(),
)

COLUMN_NOTES = _build_schema(column_name=StringType(), description=StringType())
