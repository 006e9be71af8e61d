"""Map source system type names to canonical data types."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# Type names used by databases, data lake formats and business systems, keyed by canonical type.
TYPE_NAMES = {
    "string": (
        "VARCHAR",
        "VARCHAR2",
        "NVARCHAR",
        "LONGVARCHAR",
        "CHAR",
        "NCHAR",
        "CHARACTER",
        "CHARACTER VARYING",
        "TEXT",
        "NTEXT",
        "TEXTAREA",
        "LONGTEXTAREA",
        "PICKLIST",
        "REFERENCE",
        "PHONE",
        "URL",
        "ID",
        "UNIQUEIDENTIFIER",
        "BIT",
        "VARBIT",
        "BIT VARYING",
        "STRING",
        "String",
    ),
    "binary": ("BINARY", "VARBINARY", "LONGVARBINARY"),
    "boolean": ("BOOLEAN", "BOOL"),
    "integer": (
        "INT",
        "INTEGER",
        "NUMBER",
        "BIGINT",
        "MEDIUMINT",
        "SMALLINT",
        "TINYINT",
        "INT UNSIGNED",
        "SMALLSERIAL",
        "SERIAL",
        "BIGSERIAL",
        "INT32",
    ),
    "currency": ("MONEY", "CURRENCY"),
    "decimal": ("DECIMAL", "FIXED_LEN_BYTE_ARRAY"),
    "float": ("FLOAT", "DOUBLE", "NUMERIC", "LONG", "REAL"),
    "date": (
        "DATE",
        "DATETIME",
        "DATETIME2",
        "DATETIMEOFFSET",
        "SMALLDATETIME",
        "TIMESTAMP",
        "TIMESTAMP WITHOUT TIME ZONE",
        "TIMESTAMP WITH TIME ZONE",
        "YEAR",
    ),
    "time": ("TIME", "TIME WITHOUT TIME ZONE", "TIME WITH TIME ZONE"),
}


def canonical_type(type_name: Column) -> Column:
    """Return the canonical type for a source type name, or null if there is no exact match."""
    return coalesce(
        *(
            when(type_name.isin(*names), canonical)
            for canonical, names in TYPE_NAMES.items()
        )
    )
