"""Standard source schemas and schema validation."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dialbook.errors import SchemaError
from dialbook.functions.text import normalize_string


@dataclass(frozen=True)
class SourceSchema:
    """Column types of one source. The core reports need only the ``required`` columns."""

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


SCHEMAS = {
    "leads": SourceSchema(
        required={
            "phone": "string",
            "contact_phone": "string",
            "national_id": "string",
            "period": "string",
            "campaign": "string",
        },
        optional={
            "lead_id": "bigint",
            "customer_name": "string",
            "city": "string",
            "segment": "string",
            "tenure_months": "int",
            "monthly_fee": "decimal(10,2)",
            "data_mb": "int",
            "assigned_on": "date",
            "notes": "string",
        },
    ),
    "calls": SourceSchema(
        required={
            "phone": "string",
            "status": "string",
            "managed": "int",
            "contacted": "int",
            "effective": "int",
            "priority": "int",
            "call_ts": "timestamp_ntz",
            "period": "string",
            "campaign": "string",
        },
        optional={"call_id": "bigint", "loaded_at": "timestamp_ntz"},
    ),
    "dialer_log": SourceSchema(
        required={
            "phone": "string",
            "status": "string",
            "duration_sec": "int",
            "call_ts": "timestamp_ntz",
            "campaign": "string",
        },
        optional={
            "call_id": "bigint",
            "agent_id": "bigint",
            "comments": "string",
            "loaded_at": "timestamp_ntz",
        },
    ),
    "dispositions": SourceSchema(
        required={"status": "string", "disposition": "string", "contact_type": "string"}
    ),
    "raw_sales": SourceSchema(
        required={
            "phone": "string",
            "national_id": "string",
            "sale_date": "date",
            "plan": "string",
            "internet": "int",
            "voice": "int",
            "tv": "int",
        },
        optional={
            "sale_id": "bigint",
            "customer_name": "string",
            "agent_id": "bigint",
            "loaded_at": "timestamp_ntz",
        },
    ),
    "lead_files": SourceSchema(
        required={
            "line_id": "bigint",
            "file_name": "string",
            "line_no": "int",
            "raw_line": "string",
        }
    ),
    "agent_shifts": SourceSchema(
        required={
            "shift_id": "bigint",
            "agent_id": "bigint",
            "starts_at": "timestamp_ntz",
            "ends_at": "timestamp_ntz",
        },
        optional={"lead_capacity": "int"},
    ),
    "campaign_codes": SourceSchema(
        required={
            "lead_campaign": "string",
            "call_campaign": "string",
            "dialer_campaign": "string",
        }
    ),
}

# Types that can be cast losslessly to each standard type. Numeric types are never promoted to
# string, because a phone stored as a number has already lost its leading zeros. Timezone-aware
# timestamps are converted to local time in the session time zone.
_TYPE_PROMOTIONS = {
    "int": {"boolean", "tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "timestamp_ntz": {"timestamp"},
}
# Columns that source systems commonly store as a different type.
_ALTERNATE_COLUMN_TYPES = {
    "period": {"int", "bigint"},
    "sale_date": {"timestamp_ntz", "timestamp"},
}


def standardize_column_names(
    columns: list[str], source: str, column_map: Mapping[str, str] | None = None
) -> list[str]:
    """Return the standard name for each column, leaving unknown columns unchanged.

    ``column_map`` maps source system names to standard names. Matching ignores case, accents,
    whitespace and underscores.
    """
    name_lookup = {_normalize_column_name(name): name for name in SCHEMAS[source].types}
    name_lookup |= {
        _normalize_column_name(raw_name): name
        for raw_name, name in (column_map or {}).items()
    }
    standard_names = [
        name_lookup.get(_normalize_column_name(name), name) for name in columns
    ]
    collisions = [
        raw_name
        for raw_name, name in zip(columns, standard_names)
        if standard_names.count(name) > 1
    ]
    if collisions:
        raise SchemaError(
            f"{source}: columns {collisions} map to the same standard name"
        )
    return standard_names


def conform_to_schema(
    df: DataFrame, source: str, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast columns to the standard schema, preserving extra columns and column order.

    Raises :class:`SchemaError` listing every missing required column and type mismatch.
    """
    if source not in SCHEMAS:
        raise SchemaError(f"{source} is none of the sources {', '.join(SCHEMAS)}")
    schema = SCHEMAS[source]
    standard_names = standardize_column_names(df.columns, source, column_map)
    actual_types = {name: dtype for name, (_, dtype) in zip(standard_names, df.dtypes)}
    errors = [
        f"{name} is missing" for name in schema.required if name not in actual_types
    ]
    casts = {}
    for name, expected_type in schema.types.items():
        dtype = actual_types.get(name, expected_type)
        if dtype in _TYPE_PROMOTIONS.get(
            expected_type, ()
        ) or dtype in _ALTERNATE_COLUMN_TYPES.get(name, ()):
            casts[name] = col(name).cast(expected_type)
        elif dtype != expected_type:
            errors.append(f"{name} is {dtype}, not {expected_type}")
    if errors:
        raise SchemaError(f"{source}: " + "; ".join(errors))
    if standard_names != df.columns:
        df = df.toDF(*standard_names)
    return df.withColumns(casts) if casts else df


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\s_]", "", normalize_string(name))
