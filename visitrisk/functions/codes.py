"""Parse code strings of the form ``<code>-<description>-<system>`` and build their mapping keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    lit,
    regexp_extract,
    replace,
    substr,
    substring_index,
    try_element_at,
    when,
)

# Maps coding system names in hospital data to those used in the condition mapping.
CODING_SYSTEMS = {"CIM9MC": "ICD9CM", "CIM10MC": "ICD10CM", "CIM10": "ICD10"}
# Placeholders and labels that appear in code columns but are not codes.
UNCODED_TEXT = "No matching concept"
CASE_LABEL_PREFIX = "potential_cases"

# Captures the third hyphen-delimited field if it is a known coding system.
_SYSTEM_PATTERN = rf"\A[^-]*+-[^-]*+-({'|'.join(CODING_SYSTEMS)})(?:-|\z)"


def _is_uncoded(text: Column) -> Column:
    return (text == UNCODED_TEXT) | text.startswith(CASE_LABEL_PREFIX)


def is_malformed(text_col: str) -> Column:
    """Check whether a value cannot be parsed as a code, excluding placeholders and case labels."""
    text = col(text_col)
    return ~(_is_uncoded(text) | text.rlike(_SYSTEM_PATTERN))


def get_code_status(text_col: str) -> Column:
    """Classify a value as ``no_code``, ``ok``, ``unknown_system`` or ``too_few_parts``, preserving nulls."""
    text = col(text_col)
    return (
        when(_is_uncoded(text), "no_code")
        .when(text.rlike(_SYSTEM_PATTERN), "ok")
        .when(text.like("%-%-%"), "unknown_system")
        .when(text.isNotNull(), "too_few_parts")
    )


def code_key(text_col: str) -> Column:
    """The mapping key of a text: ``F32.1-abc-CIM10MC`` gives ``ICD10CMF321``.

    It is null unless the text's status is ``ok``.
    """
    text = col(text_col)
    system_map = create_map(
        *[lit(name) for pair in CODING_SYSTEMS.items() for name in pair]
    )
    system = try_element_at(system_map, regexp_extract(text, _SYSTEM_PATTERN, 1))
    code = replace(substring_index(text, "-", 1), lit("."))
    return when(~_is_uncoded(text), concat(system, code))


def build_mapping_key(system_col: str, code_col: str) -> Column:
    """Build the join key for a condition mapping row, or null if the system or code is missing.

    The curated mapping prefixes ICD-9 diagnosis codes with ``D``. Hospital data does not, so it is stripped.
    """
    system, code = col(system_col), col(code_col)
    has_prefix = (system == "ICD9CM") & code.startswith("D")
    stripped_code = when(has_prefix, substr(code, lit(2))).otherwise(code)
    return when((system != "") & (code != ""), concat(system, stripped_code))
