"""Check query results on the small study against hand-calculated values."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.small_study import (
    ANXIETY,
    DEPRESSION,
    SECOND_CASE_LABEL,
    SITE_FLAGS,
    UNMAPPED,
    day,
)
from tests.support import CASE, EMERGENCY, INPATIENT, SUICIDE, assert_same_rows
from visitrisk.plans import (
    cohort,
    database,
    export,
    history,
    mappings,
    matrix,
    modelling,
    risk,
    windows,
)

MONTHS = (1, 3, 6, 12, 24)
EXPECTED = {
    database.check_schema_per_table: [
        ("clinic", "cdm", "person", "year_of_birth", "missing_column"),
        ("clinic", "cdm", "drug_exposure", "person_id", "missing_table"),
        ("clinic", "cdm", "drug_exposure", "drug_concept_id", "missing_table"),
    ],
    database.source_integrity_report: [
        ("person_no_birth_year", 4, 1),
        ("visit_unknown_person", 9, 1),
        ("visit_no_date", 9, 1),
        ("visit_ends_before_start", 9, 1),
        ("case_visit_no_condition", 9, 3),
        ("condition_no_date", 6, 1),
        ("condition_no_visit", 6, 1),
        ("condition_other_person", 6, 1),
        ("observation_no_visit", 8, 1),
        ("drug_no_concept", 5, 1),
        ("death_repeated_person", 3, 2),
    ],
    database.death_causes: [
        ("Suicidis i autolesions", SUICIDE, 1, 1),
        (None, None, 1, 0),
    ],
    mappings.mapping_conflicts: [
        ("drugs", "N05", 2, 2, 1, 2),
        ("conditions", "ICD10F32", 2, 2, 1, 2),
    ],
    mappings.mapping_coverage: [
        ("condition_occurrence", 0, 1, 1, 1, 1.0),
        ("condition_occurrence", 2014, 1, 1, 1, 1.0),
        ("condition_occurrence", 2015, 2, 2, 1, 0.5),
        ("condition_occurrence", 2018, 2, 1, 0, 0.0),
        ("observation", 0, 1, 1, 0, 0.0),
        *[
            ("observation", year, n, 0, 0, None)
            for year, n in ((2015, 3), (2016, 2), (2018, 1), (2020, 1))
        ],
        ("drug_exposure", 0, 1, 0, 0, None),
        ("drug_exposure", 2015, 2, 2, 2, 1.0),
        ("drug_exposure", 2018, 1, 1, 0, 0.0),
        ("drug_exposure", 2019, 1, 1, 1, 1.0),
    ],
    mappings.top_unmapped_codes: [
        ("conditions", 1, "ICD10Z00", 3, 3),
        ("drugs", 1, "X99", 1, 1),
    ],
    cohort.cohort_patients: [
        (1, 4, 3, day("2015-03-10"), day("2016-03-11")),
        (2, 1, 1, day("2018-01-05"), day("2018-01-05")),
    ],
    cohort.cohort_attrition: [
        (1, "all_visits", 9, 5),
        (2, "known_person", 8, 4),
        (3, "emergency", 7, 4),
        (4, "case_label", 6, 3),
        (5, "study_window", 5, 3),
        (6, "adult", 4, 2),
    ],
    cohort.washout_index_visits: [
        (10, 1, 1, day("2015-03-10"), day("2015-03-11"), 1),
        (12, 1, 2, day("2016-03-11"), day("2016-03-11"), 0),
        (20, 2, 1, day("2018-01-05"), day("2018-01-05"), 0),
    ],
    history.patient_history: [
        *[
            (1, *record, atc, None)
            for atc in ("N05", "N06")
            for record in [
                (DEPRESSION, day("2014-10-01"), INPATIENT, None),
                (ANXIETY, day("2015-03-10"), EMERGENCY, CASE),
                (ANXIETY, day("2015-03-10"), EMERGENCY, SECOND_CASE_LABEL),
                (UNMAPPED, day("2015-06-01"), EMERGENCY, CASE),
            ]
        ],
        *[
            (2, DEPRESSION, None, EMERGENCY, CASE, atc, SUICIDE)
            for atc in ("X99", None)
        ],
    ],
    history.drug_facts: [
        (1, day(date_str), drug)
        for date_str in ("2014-10-01", "2015-03-10", "2015-06-01")
        for drug in ("antidepressant", "sedative")
    ],
    windows.drug_flags_own_dates: [
        (10, "sedative", 1, day("2015-01-01")),
        (11, "sedative", 2, day("2015-05-01")),
        (12, "sedative", 1, day("2015-05-01")),
    ],
    windows.outcome_own_dates: [
        (10, True, False, 1, 1),
        (11, True, False, 1, 0),
        (12, False, False, 0, 0),
        (20, False, True, 1, 0),
    ],
    windows.outcome_by_horizon: [
        (2015, 1, 2, 0, 0.0),
        *[(2015, months, 2, 1, 0.5) for months in MONTHS[1:]],
        *[(year, months, 1, 0, 0.0) for year in (2016, 2018) for months in MONTHS],
    ],
    windows.prevalence_by_lookback: [
        *[
            (months, "anxiety", visits, visits / 4)
            for months, visits in zip(MONTHS, (1, 2, 2, 2, 3))
        ],
        *[
            (months, "depression", visits, visits / 4)
            for months, visits in zip(MONTHS[2:], (1, 2, 3))
        ],
    ],
    matrix.matrix_run_summary: [
        ("database", 5, 2, 10, 3, 2, 8),
        ("extraction", 2, 1, 3, 3, 2, 8),
    ],
    matrix.matrix_column_sums: [
        ("generic", "sex", 4, 2),
        ("generic", "age", 169, 50),
        ("generic", "events", 2, 0),
        ("drugs", "antidepressant", 4, 2),
        ("drugs", "other", 0, 0),
        ("drugs", "sedative", 4, 2),
        ("conditions", "anxiety", 3, 2),
        ("conditions", "depression", 3, 2),
        ("outcome", "outcome", 2, 2),
    ],
    matrix.cohort_characteristics: [
        (1, "25-34", 4, 1, 0.5, 2.0, 1.5, 2, 0.5),
        (0, "65+", 1, 1, 0.0, 0.0, 0.0, 0, 0.0),
    ],
    export.extraction_patient_collection: [
        (5, 3, 1, [day("2015-01-01")], [day("2015-01-01"), day("2015-05-01")]),
    ],
    export.extraction_visit_conflicts: [(1, ["gender"], 2)],
    risk.site_calibration: [("a", 4, 1, 2.0, 0.5, 0.135), ("b", 1, 1, 0.5, 2.0, 0.25)],
    risk.predictor_outcome_association: [
        ("sex", 1, 1, 1, 2, 1.5, 2.0, 6.0),
        *[(flag, 0, 0, 2, 3, None, None, None) for flag in SITE_FLAGS],
    ],
    modelling.balanced_class_weights: [
        (1, 1, 5 / 4),
        (2, 0, 5 / 6),
        (3, 0, 5 / 6),
        (4, 0, 5 / 6),
        (5, 1, 5 / 4),
    ],
    modelling.explainer_feature_bins: [
        ("sex", 0, None, 0.0, 3, 0.6, 0.0, 0.0),
        ("sex", 1, 0.0, 1.0, 2, 0.4, 1.0, 0.0),
        ("age", 0, None, 30.0, 2, 0.4, 25.0, 5.0),
        ("age", 1, 30.0, 40.0, 1, 0.2, 40.0, 0.0),
        ("age", 2, 40.0, 50.0, 1, 0.2, 50.0, 0.0),
        ("age", 3, 50.0, None, 1, 0.2, 60.0, 0.0),
        *[
            (constant, 0, None, 0.0, 5, 1.0, 0.0, 0.0)
            for constant in ("events", *SITE_FLAGS)
        ],
    ],
}


@pytest.fixture(scope="module")
def results(spark, small_dir):
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda query=query: query(spark, small_dir).toArrow())
            for query in EXPECTED
        }


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(results, query):
    actual = results[query].result()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in EXPECTED[query]
    ]
    assert_same_rows(actual, actual.from_pylist(expected_rows, actual.schema))
