"""Column expressions that validate, compare and parse JSON strings entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rpad,
    rtrim,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quartermill.functions.columns import let, named_struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'

# Limit on significant digits and exponent magnitude within which a decimal round-trips through a double.
_SAFE_DIGITS = 15
_UNSAFE_NUMBER_PREFILTER = r"\d(?<![\w.]\d)(?:[\d.]{15}|[\d.]*+[eE])"
_DECIMAL_PATTERN = r"^(-?)(\d++)\.?(\d*+)(?:[eE](.+))?"

ARRAY = "["
OBJECT = "{"


def normal_form(text: Column) -> Column:
    """Normalize to compact JSON, preserving values and key order. Return null for invalid JSON.

    Inputs that differ only in whitespace, escaping or decimal notation normalize to the same string.
    Numbers keep their exact value, even if a double cannot represent them.
    """

    def normalize(raw_json: Column) -> Column:
        def preserve_precision(parsed: Column) -> Column:
            may_lose_precision = parsed.isNotNull() & raw_json.rlike(
                _UNSAFE_NUMBER_PREFILTER
            )
            return when(
                may_lose_precision, _normalize_with_exact_numbers(raw_json)
            ).otherwise(parsed)

        return let(_round_trip_json(raw_json), preserve_precision)

    return let(text, normalize)


def extract_items_of_type(json_array: Column, item_type: str) -> Column:
    """Split a normalized JSON array into JSON strings, replacing items not of ``item_type`` with null.

    ``item_type`` is ``ARRAY`` or ``OBJECT``. Return null if the input is not an array.
    """

    def parse_items(text: Column) -> Column:
        # Parsing unquotes string items, so "[]" would be mistaken for an array. If such strings are
        # present, detect the types from a copy in which their first character is masked.
        masked_items = from_json(
            replace(text, lit(f'"{item_type}'), lit('"?')), "array<string>"
        )

        def nullify_other_types(items: Column) -> Column:
            type_probes = when(text.contains(f'"{item_type}'), masked_items).otherwise(
                items
            )
            return zip_with(
                items,
                type_probes,
                lambda item, probe: when(probe.startswith(item_type), item),
            )

        return when(
            text.startswith(ARRAY),
            let(from_json(text, "array<string>"), nullify_other_types),
        )

    return let(json_array, parse_items)


def quote_fractions(text: Column) -> Column:
    """Quote every number in valid JSON that parsing would reformat, such as ``1.50``."""
    skip_pattern = rf'[^"\d-]++|"{_STRING_BODY}"|(?!-0)-?\d++(?![.eE])'
    return regexp_replace(text, rf"\G((?:{skip_pattern})*+)([-+.\deE]++)", '$1"$2"')


def shape_of(value: Column) -> Column:
    """Return the shape of normalized JSON by replacing string contents and digit sequences with a zero.

    Keys and types are preserved, so many records map to a few distinct shapes. Sequences of 19 or more
    digits are kept because they determine whether an integer fits in 64 bits.
    """
    skip_pattern = rf'[^"\d]++|"{_STRING_BODY}":|\d{{19,}}+'
    return regexp_replace(
        value, rf'\G((?:{skip_pattern})*+)(?:("){_STRING_BODY}"|\d++)', r"$1$2\0$2"
    )


def _normalize_with_exact_numbers(text: Column) -> Column:
    """Normalize valid JSON losslessly by passing unsafe numbers through the parser as tagged strings."""
    marker = F.hex(xxhash64(text))
    tokens = regexp_extract_all(
        text, lit(rf'(?:[^"\d-]++|"{_STRING_BODY}")++|[-+.\deE]++'), 0
    )

    def quote_unsafe_number(token: Column) -> Column:
        quoted = concat(lit('"'), marker, _format_unsafe_decimal(token), lit('"'))
        return coalesce(when(token.rlike(r"^-?\d++[.eE]"), quoted), token)

    parsed = let(
        array_join(transform(tokens, quote_unsafe_number), ""), _round_trip_json
    )
    return regexp_replace(parsed, concat(lit('"'), marker, lit('([^"]++)"')), lit("$1"))


def _format_unsafe_decimal(token: Column) -> Column:
    """Format a decimal in Java double notation without redundant zeros. Return null if it is safe as a double."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(token, _DECIMAL_PATTERN, group) for group in range(1, 5)
    )
    unpadded = ltrim(concat(integer_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("decimal(37, 0)"))

    def format_decimal(number: Column) -> Column:
        digits, power = number.digits, number.power
        is_plain = power.between(-3, 6)
        places = when(is_plain, power.try_cast("int")).otherwise(0)
        padded = concat(
            repeat(lit("0"), -places),
            rpad(digits, greatest(length(digits), lit(2)), "0"),
        )
        mantissa = overlay(padded, lit("."), greatest(places, lit(0)) + 2, 0)
        formatted = when(is_plain, mantissa).otherwise(
            concat(mantissa, lit("E"), power.cast("string"))
        )
        is_safe = (digits == "") | (
            (length(digits) <= _SAFE_DIGITS) & (F.abs(power) < _SAFE_DIGITS)
        )
        return when(is_safe, None).otherwise(coalesce(concat(sign, formatted), token))

    power = shift + (length(unpadded) - length(fraction) - 1)
    return let(
        named_struct(digits=rtrim(unpadded, lit("0")), power=power), format_decimal
    )


def _round_trip_json(text: Column) -> Column:
    """Parse and reserialize JSON with Spark's parser, which reads every non-integer number as a double."""
    # Spark ignores trailing content after the first value. Finding a sentinel directly after the input
    # proves it was exactly one value. The sentinel is the input's hash, which the input cannot contain.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    is_string = ltrim(text, lit(" \t\r\n")).startswith('"')

    def unwrap_value(items: Column) -> Column:
        value = get(items, 0)
        quoted = btrim(to_json(array(value)), lit("[]"))
        serialized = when(is_string, quoted).otherwise(coalesce(value, lit("null")))
        return when((array_size(items) == 2) & (get(items, 1) == sentinel), serialized)

    return let(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), unwrap_value)
