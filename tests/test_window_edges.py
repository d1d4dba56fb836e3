"""Tests for the feature matrix at date window boundaries, using one synthetic patient per case."""

from datetime import date
from itertools import count
from typing import NamedTuple

import pytest

from tests.support import CASE, EMERGENCY, INPATIENT, SUICIDE, write_tables
from visitrisk.operators.matrix import build_database_matrix
from visitrisk.plans import inputs

MAPPED = "F32.1-low mood-CIM10MC"
UNMAPPED = "Z00-check up-CIM10MC"
EMPTY_RESULT = {"events": 0, "drugs": [], "conditions": [], "outcome": 0}
FLAGGED = {"conditions": ["depression"]}
POSITIVE = {"outcome": 1}


class WindowCase(NamedTuple):
    """A test case: a cohort visit without diagnoses, plus another visit by the same patient on ``day``."""

    day: str
    expected: dict
    code: str | None = UNMAPPED
    finding: str | None = None
    setting: int = INPATIENT
    start: str = "2017-03-10"
    end: str = "2017-03-12"
    born: int = 1970
    cause_of_death: int | None = None
    takes_drugs: bool = False


CASES = {
    "event on the visit day": WindowCase(
        "2017-03-10", {}, finding=CASE, setting=EMERGENCY
    ),
    "event the day before": WindowCase(
        "2017-03-09", {"events": 1}, finding=CASE, setting=EMERGENCY
    ),
    "event on the anniversary": WindowCase(
        "2016-03-10", {}, finding=CASE, setting=EMERGENCY
    ),
    "case label outside emergency": WindowCase("2017-01-05", {}, finding=CASE),
    "condition on the visit day": WindowCase("2017-03-10", FLAGGED, MAPPED),
    "condition the day after": WindowCase("2017-03-11", {}, MAPPED),
    "condition on the anniversary": WindowCase("2016-03-10", {}, MAPPED),
    "condition after the anniversary": WindowCase("2016-03-11", FLAGGED, MAPPED),
    "a year of 366 days": WindowCase("2015-03-10", FLAGGED, MAPPED, start="2016-03-09"),
    "leap day still seen": WindowCase(
        "2016-02-29", FLAGGED, MAPPED, start="2017-02-27"
    ),
    "leap day expired": WindowCase("2016-02-29", {}, MAPPED, start="2017-02-28"),
    "coded observation": WindowCase("2017-01-05", FLAGGED, finding=MAPPED),
    "coded observation without diagnosis": WindowCase(
        "2017-01-05", {}, None, finding=MAPPED
    ),
    "malformed code": WindowCase("2017-01-05", {}, "F32.1-CIM10MC"),
    "diagnosed as a minor": WindowCase("2016-12-01", {}, MAPPED, born=1999),
    "case the day after discharge": WindowCase("2017-03-13", {}, finding=CASE),
    "case two days after discharge": WindowCase("2017-03-14", POSITIVE, finding=CASE),
    "case on the last day of follow-up": WindowCase(
        "2018-03-11", POSITIVE, finding=CASE
    ),
    "case a year after discharge": WindowCase("2018-03-12", {}, finding=CASE),
    "case without diagnosis": WindowCase("2017-06-01", {}, None, finding=CASE),
    "suicide": WindowCase("2017-06-01", POSITIVE, cause_of_death=SUICIDE),
    "suicide without later diagnosis": WindowCase(
        "2017-01-05", {}, cause_of_death=SUICIDE
    ),
    "other death": WindowCase("2017-06-01", {}, cause_of_death=1),
    "drugs with an old diagnosis": WindowCase("2015-01-05", {}, takes_drugs=True),
    "drugs with a recent diagnosis": WindowCase(
        "2017-01-05", {"drugs": ["lithium"]}, takes_drugs=True
    ),
}


@pytest.fixture(scope="module")
def matrix(spark, tmp_path_factory):
    table_names = "person visit_occurrence observation condition_occurrence death drug_exposure".split()
    tables = {name: [] for name in table_names}
    id_counter = count(1000)

    def add_row(table_name, **row):
        tables[table_name].append({f"{table_name}_id": next(id_counter), **row})

    def add_visit(person_id, visit_id, visit_concept_id, start, end, observation_value):
        visit_keys = {"person_id": person_id, "visit_occurrence_id": visit_id}
        start = date.fromisoformat(start)
        end = date.fromisoformat(end)
        visit_dates = {"visit_start_date": start, "visit_end_date": end}
        add_row(
            "visit_occurrence",
            visit_concept_id=visit_concept_id,
            **visit_dates,
            **visit_keys,
        )
        add_row("observation", observation_source_value=observation_value, **visit_keys)
        return visit_keys

    for person_id, case in enumerate(CASES.values()):
        add_row("person", person_id=person_id, year_of_birth=case.born)
        add_visit(person_id, person_id, EMERGENCY, case.start, case.end, CASE)
        visit_keys = add_visit(
            person_id, 100 + person_id, case.setting, case.day, case.day, case.finding
        )
        if case.code:
            condition_fields = {
                "condition_start_date": date.fromisoformat(case.day),
                **visit_keys,
            }
            add_row(
                "condition_occurrence",
                condition_source_value=case.code,
                **condition_fields,
            )
        if case.cause_of_death:
            add_row("death", person_id=person_id, cause_concept_id=case.cause_of_death)
        for concept_id in (1, 1, 2) if case.takes_drugs else ():
            add_row("drug_exposure", person_id=person_id, drug_concept_id=concept_id)

    folder = write_tables(
        tmp_path_factory.mktemp("edges"),
        concept=[
            {"concept_id": 1, "concept_code": "N05AN01"},
            {"concept_id": 2, "concept_code": "X"},
        ],
        drug_map=[{"line_no": 2, "atc_code": "N05AN01", "pred_vars_1": "lithium"}],
        condition_map=[
            {
                "line_no": 2,
                "icd_system": "ICD10CM",
                "icd_code": "F321",
                "mdx_var1": "depression",
            }
        ],
        **tables,
    )
    matrix_df = build_database_matrix(
        inputs.read_clinical_tables(spark, folder), inputs.read_mappings(spark, folder)
    ).as_lists()
    return {row.visit_id: row for row in matrix_df.collect()}


@pytest.mark.parametrize(
    ("visit_id", "case"), list(enumerate(CASES.values())), ids=list(CASES)
)
def test_window_edge_case(matrix, visit_id, case):
    assert {
        column: matrix[visit_id][column] for column in EMPTY_RESULT
    } == EMPTY_RESULT | case.expected
