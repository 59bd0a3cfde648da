"""Strict parsing of JSON stored in a string column."""

from pyspark.sql.types import StructType

from wardgate.functions.sql import let, literal, named_struct, quoted

_END_SENTINEL = "_end_of_text"


def parse_json_object(text: str, schema: str, non_numeric_numbers: bool = False) -> str:
    """Parse `text` into a struct matching `schema`, or return null unless it is exactly one complete JSON object.

    On its own, `from_json` returns partial results for a truncated object and ignores trailing text. The input is
    therefore parsed as the first of two array elements. The second is a sentinel holding a hash of the input, so the
    input cannot forge it, and is reached only if nothing follows the object. NaN and Infinity are not valid JSON and
    are accepted only with `non_numeric_numbers`.
    """
    checksum = f"string(xxhash64({text}))"
    wrapped = f"""concat('[', {text}, ',{{"{_END_SENTINEL}":"', {checksum}, '"}}]')"""
    options = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{non_numeric_numbers}')"
    elements = f"from_json({wrapped}, {literal(f'array<struct<{schema}, {_END_SENTINEL} string>>')}, {options})"
    fields = named_struct(
        {name: f"pair[0].{quoted(name)}" for name in StructType.fromDDL(schema).names}
    )
    is_complete = f"array_size(pair) = 2 AND get(pair, 1).{_END_SENTINEL} = {checksum} AND get(pair, 0) IS NOT NULL"
    return let("pair", elements, f"IF({is_complete}, {fields}, NULL)")
