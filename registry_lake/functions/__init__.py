"""Scalar Column -> Column helpers; all built-in Spark expressions (codegen)."""

from registry_lake.functions.codes import (
    BRANCH_TYPE,
    COMPANY_SIZE,
    PARTNER_AGE_BAND,
    PARTNER_TYPE,
    REGISTRATION_STATUS,
    STATES,
    YES_NO,
    decode_flag,
    decode_int_code,
)
from registry_lake.functions.keys import (
    compose_registry_key,
    release_of,
    release_rank,
    with_check_digits,
    zero_pad,
)
from registry_lake.functions.parsing import (
    blank_to_null,
    digits_only,
    normalise_text,
    parse_compact_date,
    parse_compact_date_lenient,
    parse_decimal_comma,
    parse_utc_minutes,
    read_int,
    strip_accents,
    utc_date,
    valid_compact_date,
)

__all__ = [
    "BRANCH_TYPE",
    "COMPANY_SIZE",
    "PARTNER_AGE_BAND",
    "PARTNER_TYPE",
    "REGISTRATION_STATUS",
    "STATES",
    "YES_NO",
    "blank_to_null",
    "compose_registry_key",
    "decode_flag",
    "decode_int_code",
    "digits_only",
    "normalise_text",
    "parse_compact_date",
    "parse_compact_date_lenient",
    "parse_decimal_comma",
    "parse_utc_minutes",
    "read_int",
    "release_of",
    "release_rank",
    "strip_accents",
    "utc_date",
    "valid_compact_date",
    "with_check_digits",
    "zero_pad",
]
