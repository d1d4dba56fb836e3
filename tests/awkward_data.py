"""Generate small random tables with a high rate of edge cases.

All patients, codes and corrupted strings are synthetic. Dates cluster around month ends and leap days,
foreign keys are often invalid, and keys are skewed: patient 1 and visit 1 each have a third of the rows.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta

from tests.support import (
    EMERGENCY,
    EXPORT_HEADER,
    INPATIENT,
    SUICIDE,
    format_export_line,
)
from visitrisk.operators.conformance import COLUMNS_READ
from visitrisk.sources.schemas import (
    CONDITION_MAP_COLUMNS,
    EXPORT_FIELDS,
    SITE_CONDITIONS,
    SITE_DRUGS,
)

PATIENTS, VISITS = 40, 500

LABELS = [f"potential_cases_fin: {number}" for number in (1, 1, 2, 3, 0, 12)]
CODES = ["F1", "F2", "F3", "F4", "F5", "D1", "10", "D10", ""]
EDGE_CASE_TEXTS = [
    None,
    "",
    "No matching concept",
    "no matching concept",
    "potential_cases-x-CIM10",
    "F1-CIM10",
    "CIM10",
    "--CIM9MC",
    "F1-x-",
    "F1-x-cim10",
    "F1-x-CIM10 ",
    "F1-x-y-CIM10",
    "F.2.-é-CIM10-extra",
]
ATC_CODES = ["N01", "N02", "N03", "N04", "n01", "N05 ", "", None]
PREDICTOR_NAMES = [
    "mood",
    "Mood",
    "mood ",
    "a.b",
    "x`y",
    'say "no"',
    "age",
    "split",
    "caf�",
    "\U0001f48a",
]
MALFORMED_FIELDS = [
    "NULL",
    "9203.0",
    " 1980",
    "-1",
    "2016-3-9",
    "2017-02-30",
    "0000-01-01",
    "١٢",
    "1\r",
]
SCORES = [
    0.0,
    -0.0,
    1.0,
    0.5,
    0.07,
    0.29,
    math.nextafter(0.5, 1),
    None,
    math.nan,
    -0.1,
    1.5,
]


def generate_edge_case_tables(seed):
    rng = _RandomValueGenerator(seed)
    return {
        **_generate_clinical_tables(rng),
        **_generate_mapping_tables(rng),
        "extraction": _generate_export_rows(rng),
        "site_matrix": _generate_site_matrix(rng),
        "schema_columns": _generate_schema_columns(rng),
    }


class _RandomValueGenerator(random.Random):
    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def key(self, max_id):
        """Return a skewed foreign key that is 1 a third of the time and sometimes exceeds ``max_id``."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id + 3)

    def day(self):
        month_start = date(self.randint(2013, 2020), self.choice([1, 3, 3, 3, 4, 9]), 1)
        return self.maybe(month_start + timedelta(self.randint(-3, 2)))

    def end_after(self, start_date):
        if start_date is None or self.random() < 0.2:
            return self.day()
        return start_date + timedelta(self.randint(0, 2))

    def load_time(self):
        load_date = self.choice([date(2019, 7, 1), self.day() or date(2016, 4, 1)])
        return datetime(
            load_date.year, load_date.month, load_date.day, tzinfo=UTC
        ) + timedelta(hours=self.randint(-2, 1))

    def setting(self):
        return self.choice([EMERGENCY, EMERGENCY, EMERGENCY, INPATIENT, None])

    def text(self):
        if self.random() < 0.25:
            return self.choice(EDGE_CASE_TEXTS)
        return (
            f"{self.choice(CODES)}-text-{self.choice(['CIM9MC', 'CIM10MC', 'CIM10'])}"
        )

    def finding(self):
        return self.choice(LABELS) if self.random() < 0.6 else self.text()


def _generate_clinical_tables(rng):
    def generate_rows(row_count, id_column, make_fields):
        return [
            {
                id_column: row_id,
                "person_id": rng.key(PATIENTS),
                "loaded_at": rng.load_time(),
                **make_fields(),
            }
            for row_id in range(1, row_count + 1)
        ]

    def make_visit_fields():
        start_date = rng.day()
        return {
            "visit_concept_id": rng.setting(),
            "visit_start_date": start_date,
            "visit_end_date": rng.end_after(start_date),
        }

    def make_event_fields(date_column, source_value_column, source_value):
        return {
            "visit_occurrence_id": rng.maybe(rng.key(VISITS)),
            date_column: rng.day(),
            source_value_column: source_value,
        }

    def make_death_fields():
        causes = ["SuÃ¯cidis i autolesions", "Suicidis i autolesions", "Other", None]
        return {
            "person_id": rng.randint(2, PATIENTS + 3),
            "death_date": rng.day(),
            "cause_concept_id": rng.choice([SUICIDE, 0, None]),
            "cause_source_value": rng.choice(causes),
        }

    def make_drug_exposure_fields():
        return {
            "drug_concept_id": rng.maybe(
                rng.choice([0, 99, *range(10, 10 + len(ATC_CODES))])
            ),
            "drug_exposure_start_date": rng.day(),
        }

    genders = [
        {"concept_id": n, "concept_name": name}
        for n, name in enumerate([None, "MALE", "Male"])
    ]
    drugs = [
        {"concept_id": n, "concept_code": code}
        for n, code in enumerate(ATC_CODES, start=10)
    ]
    deaths = generate_rows(20, "person_id", make_death_fields)
    return {
        "concept": [{"domain_id": "Test", **concept} for concept in genders + drugs],
        "person": [
            {
                "person_id": person_id,
                "gender_concept_id": rng.maybe(rng.randint(0, 3)),
                "year_of_birth": (
                    1970
                    if person_id == 1
                    else rng.maybe(rng.choice([1900, 1966, 1991, 1998]))
                ),
            }
            for person_id in range(1, PATIENTS + 1)
        ],
        "visit_occurrence": generate_rows(
            VISITS, "visit_occurrence_id", make_visit_fields
        ),
        "condition_occurrence": generate_rows(
            900,
            "condition_occurrence_id",
            lambda: make_event_fields(
                "condition_start_date", "condition_source_value", rng.text()
            ),
        ),
        "observation": generate_rows(
            900,
            "observation_id",
            lambda: make_event_fields(
                "observation_date", "observation_source_value", rng.finding()
            ),
        ),
        "death": deaths + deaths[:3],
        "drug_exposure": generate_rows(
            150, "drug_exposure_id", make_drug_exposure_fields
        ),
    }


def _generate_mapping_tables(rng):
    def sample_predictor_name(null_rate):
        return rng.maybe(rng.choice([*PREDICTOR_NAMES, ""]), null_rate)

    drug_mappings = [
        {
            "line_no": line_no,
            "atc_code": rng.choice(ATC_CODES),
            "pred_vars_1": sample_predictor_name(0.2),
        }
        for line_no in rng.sample(range(2, 100), 16)
    ]
    condition_mappings = [
        {
            "line_no": line_no,
            "icd_system": rng.choice(
                ["ICD9CM", "ICD9CM", "ICD10CM", "ICD10", "icd10", "", None]
            ),
            "icd_code": rng.choice([*CODES, "D", "DD1", "F.1", None]),
            **{column: sample_predictor_name(0.85) for column in CONDITION_MAP_COLUMNS},
        }
        for line_no in rng.sample(range(2, 200), 70)
    ]
    return {"drug_map": drug_mappings, "condition_map": condition_mappings}


def _generate_export_rows(rng):
    lines = []
    for _ in range(500):
        start_date = rng.day()
        fields = {
            "visit_id": rng.maybe(rng.key(100)),
            "person_id": rng.maybe(rng.key(PATIENTS)),
            "gender": rng.choice(["MALE", "Male", '"MALE"', None]),
            "year_of_birth": rng.maybe(rng.choice([1970, 2005, "0007"])),
            "observation": rng.finding(),
            "healthcare_concept_id": rng.setting(),
            "visit_start_date": start_date,
            "visit_end_date": rng.end_after(start_date),
            "condition_icd_code": rng.text(),
            "condition_start_date": rng.choice(
                [rng.day()] * 20 + ["0001-01-01", "9999-12-31"]
            ),
            "atc": rng.choice(ATC_CODES),
            "death_cause_concept_id": rng.maybe(SUICIDE, 0.9),
        }
        while rng.random() < 0.2:
            fields[rng.choice(list(EXPORT_FIELDS))] = rng.choice(MALFORMED_FIELDS)
        line = format_export_line(**fields)
        conflicting_line = format_export_line(**{**fields, "gender": "FEMALE"})
        edge_case_lines = [
            line,
            conflicting_line,
            "",
            line[:20],
            line + "\t",
            EXPORT_HEADER,
            "visit_id",
        ]
        lines += [line, rng.choice(edge_case_lines)]
    return [
        {"line_id": line_id, "file_name": f"export_{line_id // 300}.tsv", "line": line}
        for line_id, line in enumerate(lines)
    ]


def _generate_site_matrix(rng):
    rows = []
    for index, site in enumerate(
        ["a"] * 200 + ["A"] * 90 + ["no positives"] * 12 + ["single"]
    ):
        flags = {name: int(rng.random() < 0.2) for name in SITE_DRUGS + SITE_CONDITIONS}
        flags |= {"cond_01": 0, "cond_02": 1, "cond_03": flags["drug_01"]}
        risk = 0 if site == "no positives" else 0.1 + 0.6 * flags["drug_01"]
        has_edge_case_score = site != "single" and rng.random() < 0.6
        rows.append(
            {
                "row_id": 7 * index - 100,
                "site": site,
                "screen_risk": (
                    rng.choice(SCORES) if has_edge_case_score else rng.random()
                ),
                "sex": rng.randint(0, 1),
                "age": rng.randint(-3, 117),
                "events": rng.choice([0, 0, 0, 1, 2, 10**6]),
                **flags,
                "outcome": int(rng.random() < risk),
            }
        )
    return rows + [
        {**row, "row_id": 10**12 + index} for index, row in enumerate(rows[:30])
    ]


def _generate_schema_columns(rng):
    required_columns = [
        (table, column) for table, columns in COLUMNS_READ.items() for column in columns
    ]
    schemas = {
        ("complete", "cdm"): required_columns,
        ("system only", "pg_catalog"): required_columns,
        ("split", "one"): required_columns[:10],
        ("split", "two"): required_columns[10:],
        ("split", "unrelated"): [("notes", "person_id")],
        ("sloppy", "cdm"): [
            (
                rng.choice([table, table, table.upper()]),
                rng.choice([column, column, f"{column} "]),
            )
            for table, column in required_columns
            if table != "death"
        ],
    }
    return [
        {
            "table_catalog": database,
            "table_schema": schema,
            "table_name": table,
            "column_name": column,
        }
        for (database, schema), columns in schemas.items()
        for table, column in columns
    ]
