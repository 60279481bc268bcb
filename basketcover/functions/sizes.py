"""SQL expressions that estimate the size of values in bytes."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

SLOT_BYTES = 8


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def row_size_sql(df: DataFrame) -> str:
    """Build SQL that estimates row size as a fixed slot per value plus variable-length data."""
    return " + ".join(
        _value_size_sql(quoted(field.name), field.dataType, depth=0)
        for field in df.schema
    )


def _value_size_sql(value: str, data_type: DataType, depth: int) -> str:
    slot = f"{SLOT_BYTES}L"
    match data_type:
        case StringType() | BinaryType():
            return f"{slot} + zeroifnull(octet_length({value}))"
        case StructType():
            fields = {
                f"{value}.{quoted(field.name)}": field.dataType for field in data_type
            }
            return " + ".join(
                _value_size_sql(*field, depth) for field in fields.items()
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _value_size_sql(
                f"map_entries({value})", ArrayType(entry_type), depth
            )
        case ArrayType():
            item = f"_item{depth}"
            item_size = _value_size_sql(item, data_type.elementType, depth + 1)
            if item not in item_size:
                return f"{slot} + greatest(size({value}), 0) * ({item_size})"
            return f"{slot} + zeroifnull(aggregate({value}, 0L, (_sum, {item}) -> _sum + {item_size}))"
    return slot
