"""Statistical randomness tests for short tokens, implemented as native Spark expressions.

The characters of a generated key are drawn uniformly and independently from its encoding's
alphabet. Those of words, names, paths and counters are not, and each test detects a different kind
of deviation.
"""

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.functions.literals import constant

_ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase
# Name, pattern and alphabet of each encoding. The first matching entry is used. Base32 and base36
# require a digit, because ordinary single-case words would otherwise match.
ENCODINGS = (
    ("decimal", "[0-9]+", digits),
    ("hex", "[0-9a-f]+", digits + "abcdef"),
    ("hex", "[0-9A-F]+", digits + "ABCDEF"),
    ("base32", "[A-Z]*+[2-7][A-Z2-7]*", "234567" + ascii_uppercase),
    ("base36", "[A-Z]*+[0-9][A-Z0-9]*", digits + ascii_uppercase),
    ("base36", "[a-z]*+[0-9][a-z0-9]*", digits + ascii_lowercase),
    ("base62", "[A-Za-z0-9]+", _ALPHANUMERIC),
    ("base64", "[A-Za-z0-9+/]+", "+/" + _ALPHANUMERIC),
    ("base64", "[A-Za-z0-9_-]+", "-_" + _ALPHANUMERIC),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would otherwise re-evaluate it at every reference.
    """
    return F.transform(F.array(value), body)[0]


def infer_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the token's encoding, or null if none matches."""
    encoding_idx = F.coalesce(
        *(
            F.when(token.rlike(f"^{pattern}$"), i)
            for i, (_, pattern, _) in enumerate(ENCODINGS)
        )
    )
    lookup_table = [
        {"name": name, "alphabet": alphabet} for name, _, alphabet in ENCODINGS
    ]
    return constant(lookup_table, "array<struct<name: string, alphabet: string>>")[
        encoding_idx
    ]


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return p-values for four tests of whether ``token`` was drawn randomly from ``alphabet``.

    ``symbols`` and ``classes`` are chi-squared uniformity tests over individual characters and
    character classes (lowercase, uppercase, other); the latter has power even on short tokens.
    ``runs`` counts transitions between the two halves of the alphabet, and ``serial`` tests the
    correlation between adjacent characters.
    """
    alphabet_size = F.length(alphabet)
    num_pairs = F.length(token) - 1
    chars = F.regexp_extract_all(token, F.lit("."), 0)
    centred_positions = F.transform(
        chars, lambda char: F.position(char, alphabet) - (alphabet_size + 1) / 2
    )

    def compute_p_values(products: Column) -> Column:
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        correlation = (
            _array_sum(products)
            / ((alphabet_size * alphabet_size - 1) / 12)
            / num_pairs
        )
        return F.struct(
            _symbol_test(token, alphabet).alias("symbols"),
            _class_test(token, alphabet).alias("classes"),
            _two_sided_p_value(
                (2 * sign_changes - num_pairs) / F.sqrt(num_pairs)
            ).alias("runs"),
            _two_sided_p_value(correlation * F.sqrt(num_pairs)).alias("serial"),
        )

    def multiply_adjacent(values: Column) -> Column:
        return F.transform(
            F.slice(values, 2, num_pairs), lambda value, i: value * values[i]
        )

    return let(let(centred_positions, multiply_adjacent), compute_p_values)


def combined_p_value(token: Column, alphabet: Column) -> Column:
    """Return the Bonferroni-corrected minimum p-value from :func:`run_randomness_tests`.

    Bonferroni is used because the tests are not independent.
    """
    return let(
        run_randomness_tests(token, alphabet),
        lambda p: F.least(
            4 * F.least(p.symbols, p.classes, p.runs, p.serial), F.lit(1.0)
        ),
    )


def _symbol_test(token: Column, alphabet: Column) -> Column:
    token_length = F.octet_length(token)
    alphabet_size = F.octet_length(alphabet)
    squared_counts = F.transform(
        F.regexp_extract_all(alphabet, F.lit("."), 0),
        lambda symbol: (token_length - F.octet_length(F.replace(token, symbol))) ** 2,
    )
    return _chi_squared_tail(
        _array_sum(squared_counts) * alphabet_size / token_length - token_length,
        alphabet_size - 1,
    )


def _class_test(token: Column, alphabet: Column) -> Column:
    def count_by_class(text: Column) -> Column:
        class_patterns = ("[a-z]", "[A-Z]", "[^a-zA-Z]")
        return F.array(
            *(F.regexp_count(text, F.lit(pattern)) for pattern in class_patterns)
        )

    def chi_squared_term(observed: Column, class_size: Column) -> Column:
        expected = class_size / F.length(alphabet) * F.length(token)
        return F.try_divide((observed - expected) ** 2, expected)

    def compute_p_value(terms: Column) -> Column:
        dof = F.size(terms) - 1
        return F.when(dof > 0, _chi_squared_tail(_array_sum(terms), dof)).otherwise(1.0)

    return let(
        F.array_compact(
            F.zip_with(
                count_by_class(token), count_by_class(alphabet), chi_squared_term
            )
        ),
        compute_p_value,
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _two_sided_p_value(z: Column) -> Column:
    return F.least(2 * _normal_tail(F.abs(z)), F.lit(1.0))


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal upper tail (Borjesson-Sundberg), within 0.3% for any ``z``."""

    def approximate_tail(x: Column) -> Column:
        density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        return F.when(x >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, approximate_tail)
