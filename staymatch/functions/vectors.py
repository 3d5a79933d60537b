"""Vector arithmetic on array columns."""

from collections.abc import Iterable

# L2 normalization divides by at least sqrt(NORM_FLOOR), then adds NORM_EPSILON to every element.
NORM_FLOOR = 1e-12
NORM_EPSILON = 1e-7


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def all_finite(vector: str) -> str:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    # array_contains returns null, not false, when it finds no match in an array with a null element.
    no_null_or_neg_inf = f"NOT array_contains({vector}, float('-Infinity'))"
    no_nan_or_pos_inf = f"coalesce(array_max({vector}) < float('Infinity'), true)"
    return f"coalesce({no_null_or_neg_inf} AND {no_nan_or_pos_inf}, false)"


def is_valid_vector(vector: str, width: int) -> str:
    """Check that a vector has exactly ``width`` elements, all finite."""
    return f"({all_finite(vector)} AND size({vector}) = {width})"


def assemble_vector(columns: Iterable[str]) -> str:
    """Assemble numeric columns into a vector, in the given order."""
    return f"array({', '.join(columns)})"


def dot(left: str, right: str, width: int) -> str:
    """Compute the dot product in double precision, unrolled as a balanced sum so that Spark can compile it."""
    terms = [f"double({left}[{dim}]) * {right}[{dim}]" for dim in range(width)]
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 2])})"
            for start in range(0, len(terms), 2)
        ]
    return terms[0]


def squared_distance(left: str, right: str) -> str:
    """Compute the squared Euclidean distance in double precision."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) - b), 0D, (total, x) -> total + x * x)"


def unit_length(vector: str, mask: str | None = None) -> str:
    """L2-normalize a vector the same way as the tower outputs, after dropping elements where ``mask`` is false."""
    if mask:
        vector = f"filter({vector}, (x, i) -> get({mask}, i))"
    normalized = f"transform({vector}, x -> x / sqrt(greatest(squares, {NORM_FLOOR})) + {NORM_EPSILON})"
    result = f"aggregate({vector}, 0D, (total, x) -> total + double(x) * x, squares -> {normalized})"
    return f"IF({all_finite(vector)}, {result}, NULL)"
