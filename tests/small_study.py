"""Synthetic study data, small enough to compute expected results by hand."""

from datetime import UTC, date, datetime

from tests.support import CASE, EMERGENCY, EXPORT_HEADER, INPATIENT, SUICIDE
from visitrisk.operators.conformance import COLUMNS_READ
from visitrisk.sources.schemas import SITE_CONDITIONS, SITE_DRUGS, TABLE_SCHEMAS

SECOND_CASE_LABEL = "potential_cases_fin: 2"
DEPRESSION = "F32-x-CIM10"
ANXIETY = "F41-x-CIM10"
UNMAPPED = "Z00-x-CIM10"
SITE_FLAGS = SITE_DRUGS + SITE_CONDITIONS

day = date.fromisoformat

_EXPORT_LINES = [
    EXPORT_HEADER,
    f"1\t5\tMALE\t1980\t{CASE}\t{EMERGENCY}\t2015-01-01\t2015-01-02\t{DEPRESSION}\t2015-01-01\tN05\t",
    f"1\t5\tFEMALE\t1980\t{CASE}\t{EMERGENCY}\t2015-01-01\t2015-01-02\t{ANXIETY}\t2015-01-01\tN05\t",
    f"2\t5\tMALE\t1980\t\t{INPATIENT}\t2015-05-01\t2015-05-02\t{DEPRESSION}\t2015-05-01\t\t{SUICIDE}",
    f"3\t6\tMALE\t1970\t\t{EMERGENCY}\t2015-05-01\t2015-05-02\t{DEPRESSION}\t2015-05-01\t\t",
    "cut off",
]

# Each row holds values for the leading columns of its table, in schema order.
_ROWS = {
    "person": [(1, 1, 1990), (2, 2, 1950), (3, 2, 2005), (4, 1, None)],
    "visit_occurrence": [
        (10, 1, EMERGENCY, day("2015-03-10"), day("2015-03-11")),
        (11, 1, EMERGENCY, day("2015-06-01"), day("2015-06-01")),
        (12, 1, EMERGENCY, day("2016-03-11"), day("2016-03-11")),
        (13, 1, INPATIENT, day("2014-10-01"), day("2014-10-02")),
        (20, 2, EMERGENCY, day("2018-01-05"), day("2018-01-05")),
        (21, 2, EMERGENCY, day("2020-02-01"), day("2020-02-01")),
        (30, 3, EMERGENCY, day("2016-01-01"), day("2016-01-01")),
        (40, 4, EMERGENCY, day("2016-01-02"), day("2016-01-01")),
        (90, 9, EMERGENCY, None, day("2016-01-01")),
    ],
    "condition_occurrence": [
        (1, 1, 13, day("2014-10-01"), DEPRESSION),
        (2, 1, 10, day("2015-03-10"), ANXIETY),
        (3, 1, 11, day("2015-06-01"), UNMAPPED),
        (4, 2, 20, None, DEPRESSION),
        (5, 3, 20, day("2018-01-05"), "broken"),
        (6, 3, 77, day("2018-01-05"), UNMAPPED),
    ],
    "observation": [
        (1, 1, 10, day("2015-03-10"), CASE),
        (2, 1, 10, day("2015-03-10"), SECOND_CASE_LABEL),
        (3, 1, 11, day("2015-06-01"), CASE),
        (4, 1, 12, day("2016-03-11"), CASE),
        (5, 2, 20, day("2018-01-05"), CASE),
        (6, 2, 21, day("2020-02-01"), CASE),
        (7, 3, 30, day("2016-01-01"), CASE),
        (8, 2, None, None, UNMAPPED),
    ],
    "death": [
        (2, day("2018-06-01"), SUICIDE, "SuÃ¯cidis i autolesions"),
        (2, day("2018-06-01"), SUICIDE, "Suicidis i autolesions"),
        (4, day("2019-01-01"), None, None),
    ],
    "drug_exposure": [
        (1, 1, 11, day("2015-01-01")),
        (2, 1, 11, day("2015-05-01")),
        (3, 1, 12, day("2019-01-01")),
        (4, 2, 13, day("2018-01-01")),
        (5, 2, 0, None),
    ],
    "concept": [
        (1, "MALE"),
        (2, "FEMALE"),
        (11, "", "Drug", "N05"),
        (12, "", "Drug", "N06"),
        (13, "", "Drug", "X99"),
    ],
    "drug_map": [
        (1, "N05", "sedative"),
        (2, "N05", "other"),
        (3, "N06", "antidepressant"),
    ],
    "condition_map": [
        (1, "ICD10", "F32", "depression"),
        (2, "ICD10", "F32", "anxiety"),
        (3, "ICD10", "F41", "anxiety"),
    ],
    "extraction": [
        (line_id, "export.tsv", line) for line_id, line in enumerate(_EXPORT_LINES)
    ],
    "site_matrix": [
        (*leading_values, 0, *[0] * len(SITE_FLAGS), outcome)
        for *leading_values, outcome in [
            (1, "a", 0.9, 1, 20, 1),
            (2, "a", 0.6, 1, 30, 0),
            (3, "a", 0.1, 0, 40, 0),
            (4, "a", 0.4, 0, 50, 0),
            (5, "b", 0.5, 0, 60, 1),
        ]
    ],
    "schema_columns": [
        ("clinic", "cdm", table, column)
        for table, columns in COLUMNS_READ.items()
        for column in columns
        if table != "drug_exposure" and column != "year_of_birth"
    ],
}


def make_small_tables():
    """Return rows keyed by table name, all with the same ``loaded_at`` timestamp."""
    load_metadata = {"loaded_at": datetime(2021, 1, 1, tzinfo=UTC)}
    return {
        table: [dict(zip(TABLE_SCHEMAS[table], row)) | load_metadata for row in rows]
        for table, rows in _ROWS.items()
    }
