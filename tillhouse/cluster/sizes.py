"""DataFrame size estimation: planner statistics and in-memory row sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# Bytes Spark uses for a fixed-width value or a pointer to a variable-length value.
_WORD_BYTES_SQL = "8L"


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate in bytes. For Parquet files this is the compressed size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def row_size_bytes(schema: StructType) -> Column:
    """Return an expression for the uncompressed size of a row with the given schema."""
    return F.expr(
        " + ".join(
            [
                _WORD_BYTES_SQL,
                *(
                    _size_bytes_sql(_quote_identifier(field.name), field.dataType)
                    for field in schema
                ),
            ]
        )
    )


def is_hashable(data_type: DataType) -> bool:
    """Check whether Spark's hash functions support the data type."""
    if isinstance(data_type, StructType):
        return all(is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def _size_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        size_exprs = [f"octet_length({expr})"]
    elif isinstance(data_type, ArrayType):
        size_exprs = [
            f"aggregate({expr}, 0L, (_sum, _item) -> _sum + {_size_bytes_sql('_item', data_type.elementType)})"
        ]
    elif isinstance(data_type, MapType):
        accessor_types = {
            "map_keys": data_type.keyType,
            "map_values": data_type.valueType,
        }
        size_exprs = [
            _size_bytes_sql(f"{accessor}({expr})", ArrayType(element_type))
            for accessor, element_type in accessor_types.items()
        ]
    elif isinstance(data_type, StructType):
        size_exprs = [
            _size_bytes_sql(f"{expr}.{_quote_identifier(field.name)}", field.dataType)
            for field in data_type
        ]
    else:
        size_exprs = []
    return " + ".join(
        [_WORD_BYTES_SQL, *(f"coalesce({size_expr}, 0)" for size_expr in size_exprs)]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
