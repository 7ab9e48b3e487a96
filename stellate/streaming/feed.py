"""The employee feed: field names, type hints and hint-driven typing.

Feed files are read with every field as raw text, then typed here.  A value
that does not fit its hint becomes NULL in bronze (and is kept verbatim by
the quarantine), so one bad value never spoils the rest of its record or
its file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_FIELDS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "hire_date",
    "job_id",
    "salary",
    "manager_id",
    "department_id",
)

# Type hints for the feed's fields; fields without a hint keep the type
# their JSON values infer to.
FEED_HINTS: dict[str, str] = {
    "employee_id": "BIGINT",
    "first_name": "STRING",
    "last_name": "STRING",
    "email": "STRING",
    "phone_number": "STRING",
    "hire_date": "DATE",
    "job_id": "BIGINT",
    "salary": "DECIMAL(8,2)",
    "manager_id": "BIGINT",
    "department_id": "BIGINT",
}

# Later arrivals win, then the greater file name, then the later position.
ARRIVAL = {"arrived_at": "TIMESTAMP", "source_file": "STRING", "record_no": "INT"}

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(text: Column) -> Column:
    """A DATE only when the text is exactly a valid ``yyyy-MM-dd`` date, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def fitted_decimal(text: Column, dtype: str) -> Column:
    """Round the written number half up to the type's scale; NULL when it does not fit."""
    scale = int(dtype.split(",")[1].rstrip(") "))
    exact = text.try_cast("decimal(38,12)")
    return F.round(exact, scale).try_cast(dtype.lower())


def typed_value(text: Column, dtype: str) -> Column:
    """Raw JSON text -> ``dtype`` without failing: a misfit becomes NULL."""
    t = dtype.upper()
    if t == "STRING":
        return text
    if t == "DATE":
        return strict_iso_date(text)
    if t.startswith("DECIMAL"):
        return fitted_decimal(text, t)
    return text.try_cast(t.lower())


def misfit(text: Column, dtype: str) -> Column:
    """True when a present value does not fit ``dtype``."""
    return text.isNotNull() & typed_value(text, dtype).isNull()


def type_by_hints(raw: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Type the raw-text columns named in ``types``; other columns pass through."""
    return raw.select(
        *[typed_value(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in raw.columns]
    )


def as_text(df: DataFrame, columns) -> DataFrame:
    """Turn typed columns into the text their JSON form would carry."""
    return df.select(*[F.col(c).cast("string").alias(c) if c in columns else F.col(c) for c in df.columns])


def latest_records(feed: DataFrame, *keys: str) -> DataFrame:
    """The last feed record of each combination of ``keys``: its typed fields and its place in the feed.

    The maximum is taken in every task first, so no key's records are gathered.
    Records without an employee id are left out.
    """
    typed = F.struct(*(typed_value(F.col(c).cast("string"), FEED_HINTS[c]).alias(c) for c in FEED_FIELDS), *ARRIVAL)
    known = feed.where(F.col("employee_id").isNotNull())
    return known.groupBy(*keys).agg(F.max_by(typed, F.struct(*ARRIVAL)).alias("last")).select("last.*")
