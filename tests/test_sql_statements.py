"""Tests that each query with a DuckDB reference statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from visitrisk.plans import (
    cohort,
    cohort_sql,
    database,
    database_sql,
    export,
    export_sql,
    history,
    history_sql,
    mappings,
    mappings_sql,
    matrix,
    matrix_sql,
    modelling,
    modelling_sql,
    risk,
    risk_sql,
    streams,
    streams_sql,
    windows,
    windows_sql,
)

STATEMENTS = {
    database.check_database_schema: database_sql.CHECK_DATABASE_SCHEMA,
    database.check_schema_per_table: database_sql.CHECK_SCHEMA_PER_TABLE,
    database.clinical_tables_load: database_sql.CLINICAL_TABLES_LOAD,
    database.source_integrity_report: database_sql.SOURCE_INTEGRITY_REPORT,
    database.death_causes: database_sql.DEATH_CAUSES,
    mappings.drug_lookup: mappings_sql.DRUG_LOOKUP,
    mappings.condition_lookup: mappings_sql.CONDITION_LOOKUP,
    mappings.predictor_catalogue: mappings_sql.PREDICTOR_CATALOGUE,
    mappings.source_code_keys: mappings_sql.SOURCE_CODE_KEYS,
    mappings.code_quarantine: mappings_sql.CODE_QUARANTINE,
    mappings.mapping_conflicts: mappings_sql.MAPPING_CONFLICTS,
    mappings.mapping_coverage: mappings_sql.MAPPING_COVERAGE,
    mappings.top_unmapped_codes: mappings_sql.TOP_UNMAPPED_CODES,
    cohort.cohort_visits: cohort_sql.COHORT_VISITS,
    cohort.cohort_patients: cohort_sql.COHORT_PATIENTS,
    cohort.cohort_attrition: cohort_sql.COHORT_ATTRITION,
    cohort.washout_index_visits: cohort_sql.WASHOUT_INDEX_VISITS,
    history.history_diagnoses: history_sql.HISTORY_DIAGNOSES,
    history.patient_history: history_sql.PATIENT_HISTORY,
    history.condition_facts: history_sql.CONDITION_FACTS,
    history.drug_facts: history_sql.DRUG_FACTS,
    history.event_and_outcome_dates: history_sql.EVENT_AND_OUTCOME_DATES,
    windows.condition_flags: windows_sql.CONDITION_FLAGS,
    windows.drug_flags: windows_sql.DRUG_FLAGS,
    windows.drug_flags_own_dates: windows_sql.DRUG_FLAGS_OWN_DATES,
    windows.prior_event_counts: windows_sql.PRIOR_EVENT_COUNTS,
    windows.prevalence_by_lookback: windows_sql.PREVALENCE_BY_LOOKBACK,
    windows.outcome_within_year: windows_sql.OUTCOME_WITHIN_YEAR,
    windows.outcome_own_dates: windows_sql.OUTCOME_OWN_DATES,
    windows.outcome_by_horizon: windows_sql.OUTCOME_BY_HORIZON,
    matrix.database_to_matrix: matrix_sql.DATABASE_TO_MATRIX,
    matrix.partner_protocol_release: matrix_sql.PARTNER_PROTOCOL_RELEASE,
    matrix.matrix_sparse_vectors: matrix_sql.MATRIX_SPARSE_VECTORS,
    matrix.matrix_incremental_refresh: matrix_sql.MATRIX_INCREMENTAL_REFRESH,
    matrix.matrix_run_summary: matrix_sql.MATRIX_RUN_SUMMARY,
    matrix.matrix_column_sums: matrix_sql.MATRIX_COLUMN_SUMS,
    matrix.cohort_characteristics: matrix_sql.COHORT_CHARACTERISTICS,
    matrix.predictor_cooccurrence: matrix_sql.PREDICTOR_COOCCURRENCE,
    export.extraction_typed_rows: export_sql.EXTRACTION_TYPED_ROWS,
    export.extraction_quarantine: export_sql.EXTRACTION_QUARANTINE,
    export.extraction_cohort_visits: export_sql.EXTRACTION_COHORT_VISITS,
    export.extraction_visit_conflicts: export_sql.EXTRACTION_VISIT_CONFLICTS,
    export.extraction_patient_collection: export_sql.EXTRACTION_PATIENT_COLLECTION,
    export.extraction_to_matrix: export_sql.EXTRACTION_TO_MATRIX,
    risk.classification_metrics: risk_sql.CLASSIFICATION_METRICS,
    risk.site_calibration: risk_sql.SITE_CALIBRATION,
    risk.rank_auc: risk_sql.RANK_AUC,
    risk.threshold_sweep: risk_sql.THRESHOLD_SWEEP,
    risk.risk_percentiles: risk_sql.RISK_PERCENTILES,
    risk.risk_decile_membership: risk_sql.RISK_DECILE_MEMBERSHIP,
    risk.risk_decile_table: risk_sql.RISK_DECILE_TABLE,
    risk.site_high_risk_deciles: risk_sql.SITE_HIGH_RISK_DECILES,
    risk.predictor_outcome_association: risk_sql.PREDICTOR_OUTCOME_ASSOCIATION,
    modelling.matrix_file_round_trip: modelling_sql.MATRIX_FILE_ROUND_TRIP,
    modelling.balanced_class_weights: modelling_sql.BALANCED_CLASS_WEIGHTS,
    modelling.explainer_feature_bins: modelling_sql.EXPLAINER_FEATURE_BINS,
    streams.stream_extraction_ingest: streams_sql.STREAM_EXTRACTION_INGEST,
    streams.stream_repeat_events: streams_sql.STREAM_REPEAT_EVENTS,
    streams.stream_cohort_visits: streams_sql.STREAM_COHORT_VISITS,
    streams.stream_condition_profile: streams_sql.STREAM_CONDITION_PROFILE,
    streams.stream_outcome_labels: streams_sql.STREAM_OUTCOME_LABELS,
    streams.stream_monthly_cases: streams_sql.STREAM_MONTHLY_CASES,
    streams.stream_decile_monitor: streams_sql.STREAM_DECILE_MONITOR,
}


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, folder):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda query=query: query(spark, folder).toArrow())
            for query in dict.fromkeys(selected_queries)
        }


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(results, folder, query):
    expected = run_sql(STATEMENTS[query], folder)
    assert len(expected) > 0
    assert_same_rows(results[query].result(), expected)
