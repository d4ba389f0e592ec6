"""Lossless schema merging between incoming data and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# Maximum decimal digits per integer type, and the digits each float type represents exactly.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_FLOAT_DIGITS = {FloatType(): 7, DoubleType(): 15}


class LossyTypeError(TypeError):
    """Raised when a column's stored type cannot represent every value of the incoming type."""


def merge_types(stored: DataType, incoming: DataType, column: str = "") -> DataType:
    """Return the stored type, recursively extended with any new fields of the incoming type.

    Sources have limited retention, so a value truncated or rounded by a cast would be lost
    permanently. An incoming type that doesn't fit the stored one raises `LossyTypeError` instead.
    """
    match stored, incoming:
        case StructType(), StructType():
            return _merge_struct_fields(
                stored, incoming, f"{column}." if column else ""
            )
        case ArrayType(), ArrayType():
            return ArrayType(
                merge_types(stored.elementType, incoming.elementType, column)
            )
        case MapType(), MapType():
            key_type = merge_types(stored.keyType, incoming.keyType, column)
            return MapType(
                key_type, merge_types(stored.valueType, incoming.valueType, column)
            )
    if not _can_cast_losslessly(stored, incoming):
        raise LossyTypeError(
            f"{column} is stored as {stored.simpleString()}, "
            f"which cannot hold every {incoming.simpleString()}"
        )
    return stored


def _merge_struct_fields(
    stored: StructType, incoming: StructType, prefix: str
) -> StructType:
    unmatched = {field.name.lower(): field for field in incoming}
    fields = []
    for field in stored:
        incoming_field = unmatched.pop(field.name.lower(), field)
        data_type = merge_types(
            field.dataType, incoming_field.dataType, prefix + field.name
        )
        fields.append(StructField(field.name, data_type))
    return StructType([*fields, *unmatched.values()])


def _can_cast_losslessly(stored: DataType, incoming: DataType) -> bool:
    match stored, incoming:
        case (
            (_, NullType()) | (StringType(), StringType()) | (DoubleType(), FloatType())
        ):
            return True
        case DecimalType(), DecimalType():
            return (
                0
                <= stored.scale - incoming.scale
                <= stored.precision - incoming.precision
            )
        case DecimalType(), _ if incoming in _INTEGER_DIGITS:
            return _INTEGER_DIGITS[incoming] <= stored.precision - stored.scale
        case _ if incoming in _INTEGER_DIGITS:
            return _INTEGER_DIGITS[incoming] <= (_INTEGER_DIGITS | _FLOAT_DIGITS).get(
                stored, 0
            )
    return stored == incoming
