"""JSON parsing and serialisation. These functions take and return Spark SQL strings for use in `selectExpr`."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import ArrayType, DataType, StringType, StructType

# A plain cast would accept 'NaN', 'Infinity' and '1d' as numbers, '2017' as a timestamp, and 'yes' as true.
_TYPE_PATTERNS = {
    "boolean": r"^(true|false)$",
    "double": r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$",
    "timestamp_ntz": r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$",
}


def sql_let(name: str, value: str, body: str) -> str:
    """Build a let binding that evaluates `value` once and exposes it to `body` as `name`.

    This works because `aggregate` over an empty array passes its initial value straight to the finish function.
    """
    return f"aggregate(array(), {value}, ({name}, nothing) -> {name}, {name} -> {body})"


def safe_cast_text(text: str, data_type: str) -> str:
    """Cast a string to `data_type`, returning null if it is not a valid value of that type."""
    if data_type in _TYPE_PATTERNS:
        text = f"if({text} RLIKE r'{_TYPE_PATTERNS[data_type]}', {text}, NULL)"
    return f"try_cast({text} AS {data_type})"


def scalar_text_or_null(text: str) -> str:
    """Return a field parsed as a string, or null if it was an object or array, which Spark returns as raw JSON."""
    is_nested = (
        f"json_object_keys({text}) IS NOT NULL OR json_array_length({text}) IS NOT NULL"
    )
    return f"if((startswith({text}, '{{') OR startswith({text}, '[')) AND ({is_nested}), NULL, {text})"


@cache
def parse_json_lenient(text: str, schema: str) -> str:
    """Parse JSON with the given schema, setting only the mismatched values to null.

    Plain `from_json` discards an entire array if one element is malformed, and treats an object as a single-element
    array. Documents that match the schema are parsed once; the rest fall back to level-by-level parsing.
    """
    single_pass_expr = f"""from_json(
        concat('{{"value":', {text}, '}}'), 'value {schema}, misfit string',
        map('columnNameOfCorruptRecord', 'misfit', 'allowNonNumericNumbers', 'false'))"""
    fallback_expr = _parse_json_by_level(text, DataType.fromDDL(schema))
    return sql_let(
        "whole",
        single_pass_expr,
        f"if(whole.misfit IS NULL, whole.value, {fallback_expr})",
    )


def array_size_or_zero(array: str) -> str:
    """Return the size of an array, or 0 if it is null."""
    return f"coalesce(array_size({array}), 0)"


def json_value(value: str) -> str:
    """Serialise a string, number or null to JSON. `to_json` does not accept scalars directly."""
    return f"trim(BOTH '[]' FROM to_json(array({value})))"


def json_object(**fields: str) -> str:
    """Build a JSON object from field values that are already serialised as JSON."""
    pairs = ", ',', ".join(
        f"""'"{name}":', coalesce({text}, 'null')""" for name, text in fields.items()
    )
    return f"concat('{{', {pairs}, '}}')"


def _parse_json_by_level(text: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        element_expr = _parse_json_by_level("element", data_type.elementType)
        return (
            f"transform(from_json({text}, 'array<string>'), element -> {element_expr})"
        )
    if not isinstance(data_type, StructType):
        return safe_cast_text(text, data_type.simpleString())
    raw_struct_expr = f"from_json({text}, '{', '.join(f'{field.name} string' for field in data_type)}')"
    if all(isinstance(field.dataType, StringType) for field in data_type):
        return raw_struct_expr
    field_exprs = (
        f"'{f.name}', {_parse_json_by_level(f'members.{f.name}', f.dataType)}"
        for f in data_type
    )
    return sql_let(
        "members", raw_struct_expr, f"named_struct({', '.join(field_exprs)})"
    )
