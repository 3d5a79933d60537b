"""Parse strings into typed values. Malformed input yields null, regardless of ANSI mode."""

_INTEGER = "[+-]?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?"

# The only accepted format for each type in an input file.
TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": f"{_INTEGER}(?:[.][0-9]+)?(?:[eE]{_INTEGER})?",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE} {_TIME}",
}


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def parse_strict(text: str, data_type: str) -> str:
    """Cast ``text`` to ``data_type`` if it exactly matches that type's format. Empty strings become null."""
    if data_type == "string":
        return f"IF({text} = '', NULL, {text})"
    return f"IF({_matches_pattern(text, TYPE_PATTERNS[data_type])}, try_cast({text} AS {data_type}), NULL)"


def parse_number_lenient(text: str, data_type: str) -> str:
    """Parse a decimal number, allowing surrounding spaces. Integer types truncate it; overflow yields null."""
    is_number = _matches_pattern(text, f" *{_INTEGER}(?:[.][0-9]*)? *")
    if data_type in ("float", "double"):
        value = f"try_cast({text} AS {data_type})"
        return (
            f"IF({is_number} AND abs({value}) < {data_type}('Infinity'), {value}, NULL)"
        )
    return f"IF({is_number}, try_cast(substring_index({text}, '.', 1) AS {data_type}), NULL)"


def parse_pipe_list(text: str) -> str:
    """Split pipe-delimited ``text``, leaving the elements unchanged. Null or empty input yields null."""
    return rf"IF({text} = '', NULL, split({text}, r'\|'))"


def split_once(text: str, separator: str) -> str:
    """Split ``text`` into an array via a generator, so later filters do not re-evaluate ``split`` on every use."""
    return f"explode(array(split({text}, r'{separator}')))"
