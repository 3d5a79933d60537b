"""Convert categorical values to the string tokens used as keys in vocabularies and embedding tables."""

from staymatch.functions.sql import literal
from staymatch.schema import MISSING


def format_float(value: str) -> str:
    """Format a 32-bit float as the shortest plain decimal string that round-trips, such as ``4.0``."""
    candidates = [
        f"try_cast(format_string('%.{digits}e', {value}) AS double)"
        for digits in range(9)
    ]
    shortest = (
        "CASE "
        + " ".join(
            f"WHEN float({rounded}) = {value} THEN {rounded}" for rounded in candidates
        )
        + " END"
    )
    without_exponent = f"format_number({shortest}, '0.0{'#' * 53}')"
    return f"IF(contains(string({value}), 'E'), {without_exponent}, string({value}))"


def token(value: str, data_type: str, missing_token: str = MISSING) -> str:
    """Convert a value to a string token, or an array to an array of tokens, using ``missing_token`` for null input."""
    if data_type.startswith("array"):
        return (
            f"coalesce(CAST({value} AS array<string>), array({literal(missing_token)}))"
        )
    text = format_float(value) if data_type == "float" else f"string({value})"
    return f"coalesce({text}, {literal(missing_token)})"


def token_list(value: str, data_type: str, split_words: bool) -> str:
    """Convert a value to a token array, flattening nested arrays and optionally splitting a string into words."""
    while data_type.startswith("array<array"):
        value = f"flatten(array_compact({value}))"
        data_type = data_type.removeprefix("array<")
    if data_type.startswith("array"):
        return f"CAST({value} AS array<string>)"
    if data_type == "string" and split_words:
        return f"IF(contains({value}, ' '), split({value}, ' '), array({value}))"
    return f"array(string({value}))"
