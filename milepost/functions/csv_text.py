"""Strict CSV field parsing and type validation.

Spark's CSV reader silently repairs malformed quoting and accepts numbers such as ``1d``. Uploads
must instead be accepted or rejected line by line, so they are read as text and validated with these
expressions. The functions take and return SQL strings so they can be nested inside lambdas.
"""

# Matches a quoted field with inner quotes escaped by doubling. The pattern never backtracks, so a very
# long field neither slows down matching nor overflows the stack.
_QUOTED_FIELD_PATTERN = r'"(?>[^"]*)(?:""(?>[^"]*))*+"'

# The accepted format for each type, from most to least specific. The cast that follows the match
# checks what a regex cannot: that an int is in range and that a date is valid.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?",
}
CHECKED_TYPES = (*_TYPE_PATTERNS, "boolean")


def split_fields(line: str) -> str:
    """Build SQL that splits a line into an array of unquoted fields, or null if its quoting is malformed.

    The line is segmented into quoted fields and the runs of unquoted fields between them, so most fields only
    need a plain split. Any malformed remainder becomes a final null segment, which makes the whole result null.
    """
    segments = f"""regexp_extract_all(concat({line}, ','), r'(?s)({_QUOTED_FIELD_PATTERN}|[^"]*|.*),', 1)"""
    segment_fields = rf"""CASE
        WHEN NOT contains(run, '"') THEN split(run, ',')
        WHEN run RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z' THEN array(replace(substr(run, 2, length(run) - 2), '""', '"'))
    END"""
    return f"""if(contains({line}, '"'), flatten(transform({segments}, run -> {segment_fields})), split({line}, ','))"""


def cast_field(field: str, type_name: str) -> str:
    """Build SQL that casts a field to ``type_name``, or null if it is empty or invalid for that type."""
    if type_name == "string":
        return f"if({field} = '', NULL, {field})"
    if type_name == "boolean":
        return f"CASE lower({field}) WHEN 'false' THEN false WHEN 'true' THEN true END"
    return rf"if({field} RLIKE r'\A(?:{_TYPE_PATTERNS[type_name]})\z', try_cast({field} AS {type_name}), NULL)"


def infer_type_index(field: str) -> str:
    """Build SQL for the index of a field's first matching type in ``CHECKED_TYPES``; ``len(CHECKED_TYPES)`` if none.

    Most fields are plain text, so cheap checks on the first character and length run before any pattern matching.
    """
    may_be_number = f"left({field}, 1) <= '9' OR {field} = 'NaN'"
    checks = {
        name: f"({may_be_number}) AND {cast_field(field, name)} IS NOT NULL"
        for name in _TYPE_PATTERNS
    }
    checks["boolean"] = (
        f"octet_length({field}) <= length('false') AND {cast_field(field, 'boolean')} IS NOT NULL"
    )
    when_clauses = " ".join(
        f"WHEN {checks[name]} THEN {index}" for index, name in enumerate(CHECKED_TYPES)
    )
    return f"CASE {when_clauses} ELSE {len(CHECKED_TYPES)} END"


def resolve_common_type(min_index: str, max_index: str) -> str:
    """Build SQL for a column's type name, given the minimum and maximum ``infer_type_index`` of its fields.

    Ints can widen to double. No other formats overlap, so any other mix, or no values at all, resolves to string.
    """
    type_names = ", ".join(map(repr, (*CHECKED_TYPES, "string")))
    is_compatible = (
        f"{min_index} = {max_index} OR {max_index} = {CHECKED_TYPES.index('double')}"
    )
    return f"if({is_compatible}, get(array({type_names}), {max_index}), 'string')"


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases ASCII letters and leaves all other characters unchanged."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
