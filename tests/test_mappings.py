from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from tests.support import collect_sorted_rows, run_sql
from visitrisk.catalogue import Catalogue
from visitrisk.errors import InputError
from visitrisk.functions.codes import code_key, get_code_status, is_malformed
from visitrisk.functions.flag_sets import FlagSet
from visitrisk.operators import lookups
from visitrisk.plans.mappings import patients_per_predictor_approx
from visitrisk.plans.mappings_sql import PATIENTS_PER_PREDICTOR
from visitrisk.sources.literals import create_literal_df
from visitrisk.sources.mappings import Mappings
from visitrisk.sources.schemas import CONDITION_MAP_COLUMNS

CODE_PARSING_CASES = {
    "F32.1-abc-CIM10MC": ("ok", "ICD10CMF321"),
    "2.9.6-abc-CIM9MC-more": ("ok", "ICD9CM296"),
    "--CIM10": ("ok", "ICD10"),
    "F32-two\nlines-CIM10": ("ok", "ICD10F32"),
    "F32-abc-CIM10\n": ("unknown_system", None),
    "F32-self-harm-CIM10": ("unknown_system", None),
    "F32-\n-cim10": ("unknown_system", None),
    "F32-CIM10": ("too_few_parts", None),
    "": ("too_few_parts", None),
    "No matching concept": ("no_code", None),
    "potential_cases-abc-CIM10": ("no_code", None),
    None: (None, None),
}


def test_parses_status_and_key_from_code_strings(spark):
    texts_df = create_literal_df(
        spark, [[text] for text in CODE_PARSING_CASES], "text string"
    )
    parsed_df = texts_df.select(
        "text", get_code_status("text"), code_key("text"), is_malformed("text")
    )
    for text, status, key, malformed in parsed_df.collect():
        assert (status, key) == CODE_PARSING_CASES[text]
        assert bool(malformed) == (status in ("unknown_system", "too_few_parts"))


@pytest.fixture
def curated(spark, tmp_path):
    # Synthetic mapping files; the 0xE9 byte is deliberately invalid UTF-8.
    (tmp_path / "drugs.tsv").write_text(
        "atc_code\tname\tPRED_VARS_1\nN01\tx\t\nN01\tx\tfirst\nN01\tx\tsecond\n\tx\tno code\n"
    )
    header = (
        "\t".join(("icd_system", "icd_code", *CONDITION_MAP_COLUMNS))
        .upper()
        .replace("_", " ")
    )
    lines = [
        b"ICD9CM\tD296\tmood\t\t\tmood",
        b"ICD9CM\t296\toverruled",
        b"ICD10\tD50\t\tan\xe9mia ",
    ]
    (tmp_path / "conditions.tsv").write_bytes(b"\r\n".join([header.encode(), *lines]))
    return Mappings.from_files(
        spark, f"{tmp_path}/drugs.tsv", f"{tmp_path}/conditions.tsv"
    )


def test_lookups_keep_first_valid_mapping_per_code(curated):
    assert lookups.drug_lookup(curated.drug_map).collect() == [("N01", "first", 3)]
    assert sorted(lookups.build_condition_lookup(curated.condition_map).collect()) == [
        ("ICD10D50", "an�mia ", "mdx_var2", 4),
        ("ICD9CM296", "mood", "mdx_var1", 2),
    ]


def test_catalogue_includes_predictors_from_all_mapping_rows(curated):
    assert lookups.build_catalogue(curated) == Catalogue(
        drugs=("first", "no code", "second"),
        conditions=("an�mia ", "mood", "overruled"),
    )


def test_rejects_oversized_catalogue(curated):
    with pytest.raises(InputError, match="more than 5 predictors"):
        lookups.build_catalogue(replace(curated, max_predictors=5))


def test_missing_mapping_error_includes_name_and_path(spark, tmp_path):
    with pytest.raises(InputError, match="drug_map is missing.*nowhere.tsv"):
        Mappings.from_files(spark, f"{tmp_path}/nowhere.tsv", f"{tmp_path}/nowhere.tsv")


def test_rejects_mapping_with_missing_columns(spark, tmp_path):
    (tmp_path / "drugs.tsv").write_text("atc_code\tname\nN01\tx\n")
    with pytest.raises(InputError, match="lacks the columns pred_vars_1"):
        Mappings.from_files(spark, f"{tmp_path}/drugs.tsv", f"{tmp_path}/drugs.tsv")


def test_colliding_predictor_names_get_unique_column_names():
    catalogue = Catalogue(
        drugs=("Age", "both", "both#4", "plain"), conditions=("BOTH", "outcome")
    )
    assert catalogue.flag_columns == [
        "Age#3",
        "both#4#4",
        "both#4",
        "plain",
        "BOTH#7",
        "outcome#8",
    ]


@pytest.mark.parametrize("size", [0, 1, 62, 63, 64, 130])
def test_flag_set_members_round_trip(spark, size):
    flags = FlagSet("flags", tuple(f"name {index}" for index in range(size)))
    set_bits = [index for index in (0, 61, 62, 63, 126, 129) if index < size]
    names_df = create_literal_df(
        spark, [[flags.names[index]] for index in set_bits * 2], "name string"
    )
    flags_df = names_df.agg(*flags.collect("name"))
    members, positions, count = flags_df.select(
        flags.members(), flags.positions(3), flags.size()
    ).first()
    assert members == [flags.names[index] for index in set_bits]
    assert (positions, count) == ([3 + index for index in set_bits], len(set_bits))
    dense_values = flags_df.select(expr(f"array({', '.join(flags.cells())})")).first()[
        0
    ]
    assert dense_values == [int(index in set_bits) for index in range(size)]


def test_approximate_patient_counts_are_within_tolerance(spark, data_dir):
    estimates = collect_sorted_rows(patients_per_predictor_approx(spark, data_dir))
    exact_counts = collect_sorted_rows(run_sql(PATIENTS_PER_PREDICTOR, data_dir))
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert estimate == {
            **exact,
            "patients": pytest.approx(exact["patients"], rel=0.05, abs=2),
        }
