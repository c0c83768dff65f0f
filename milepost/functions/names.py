"""SQL quoting and escaping for names that come from data, such as unknown CSV columns."""


def quoted(name: str) -> str:
    """Quote and escape a name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int) -> str:
    """Format a string or integer as an SQL literal."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
