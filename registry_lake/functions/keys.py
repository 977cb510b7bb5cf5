"""Registry numbers: padding, the 14-character key, check digits, releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights of the two modulo-11 check digits of a 14-digit registry number.
FIRST_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def zero_pad(col: Column | str, width: int) -> Column:
    """Left-pad with ``0`` to ``width``; longer text is cut to ``width``."""
    return F.lpad(_c(col).cast("string"), width, "0")


def compose_registry_key(base: Column | str, branch: Column | str, check: Column | str,
                         pad_base: bool = False) -> Column:
    """Company base + 4-digit branch + 2 check digits; NULL if a part is NULL.
    Check digits are not validated here (see :func:`check_digits`)."""
    b = zero_pad(base, 8) if pad_base else _c(base).cast("string")
    return F.concat(b, zero_pad(branch, 4), zero_pad(check, 2))


def _digit(total: Column) -> Column:
    rest = total % 11
    return F.when(rest < 2, F.lit(0)).otherwise(F.lit(11) - rest)


def with_check_digits(df: DataFrame, base: str = "cnpj_basico", branch: str = "cnpj_ordem",
                      name: str = "expected_dv") -> DataFrame:
    """Add ``name``: the two check digits of ``base || branch`` (8 + 4 ASCII
    digits) as a 2-character string; NULL unless both parts have exactly
    that shape.

    The twelve digits are projected as columns first and the weighted sums
    are taken over those columns; the second digit weighs the first by 2,
    so it is the twelve-digit sum under the second weights plus twice the
    first digit. Written as one nested expression instead, the first digit
    is repeated inside the second and the generated code grows past what
    the JVM compiles, running many times slower."""
    twelve = F.concat(F.col(base), F.col(branch))
    digits = [f"_cd{i}" for i in range(12)]
    with_digits = df.select(
        "*", *[(F.ascii(F.substring(twelve, i + 1, 1)) - F.lit(48)).alias(d) for i, d in enumerate(digits)])
    first_sum = sum((F.col(d) * w for d, w in zip(digits, FIRST_DIGIT_WEIGHTS)), F.lit(0))
    with_first = with_digits.withColumn("_cd_first", _digit(first_sum))
    second_sum = sum((F.col(d) * w for d, w in zip(digits, SECOND_DIGIT_WEIGHTS[:12])), F.lit(0)) \
        + F.col("_cd_first") * F.lit(SECOND_DIGIT_WEIGHTS[12])
    ok = F.col(base).rlike(r"^[0-9]{8}$") & F.col(branch).rlike(r"^[0-9]{4}$")
    expected = F.when(ok, F.concat(F.col("_cd_first").cast("string"), _digit(second_sum).cast("string")))
    return with_first.withColumn(name, expected).drop(*digits, "_cd_first")


def release_of(source_file: Column | str = "source_file") -> Column:
    """The release a shard belongs to: the ``YYYY-MM`` before ``/``."""
    return F.substring_index(_c(source_file), "/", 1)


def release_rank(release: Column | str) -> Column:
    """``YYYY-MM`` as a sortable integer (``2024-03`` -> 202403)."""
    return F.regexp_replace(_c(release), "-", "").try_cast("int")
