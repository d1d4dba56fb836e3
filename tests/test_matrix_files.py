import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from visitrisk.catalogue import Catalogue
from visitrisk.errors import InputError
from visitrisk.plans import matrix_sql
from visitrisk.plans.matrix import matrix_wide_table
from visitrisk.sources.literals import create_literal_df
from visitrisk.sources.matrix_files import (
    read_catalogue,
    read_matrix,
    write_catalogue,
    write_matrix,
)
from visitrisk.sources.schemas import to_ddl

SMALL_CATALOGUE = Catalogue(drugs=("lithium",), conditions=())
HEADER = "sex\tage\tevents\tlithium\toutcome\n"


@pytest.mark.parametrize("rows", [0, 5])
def test_round_trip_preserves_special_column_names_and_nulls(spark, tmp_path, rows):
    catalogue = Catalogue(
        ("a.b", "x`y", " padded ", "tab\there"), ('say "no"', "A.B", "1,\n2", "é\\")
    )
    data = [[1, None, index, *[index % 2] * 9] for index in range(rows)]
    matrix = create_literal_df(spark, data, to_ddl(catalogue.matrix_schema))
    write_matrix(matrix, catalogue, str(tmp_path))
    loaded_matrix, loaded_catalogue = read_matrix(spark, str(tmp_path))
    assert loaded_catalogue == catalogue
    assert loaded_matrix.dtypes == matrix.dtypes
    assert_same_rows(loaded_matrix, matrix)


def test_reads_single_file_with_block_style_yaml_catalogue(spark, tmp_path):
    pytest.importorskip("yaml")
    catalogue_yaml = (
        "conditions: []\ndrugs:\n- lithium\ngeneric:\n- sex\n- age\n- events\n"
    )
    (tmp_path / "predictors.yaml").write_text(catalogue_yaml)
    (tmp_path / "matrix.tsv").write_text(f"{HEADER}1\t40\t2\t1\t0\n")
    matrix, catalogue = read_matrix(spark, str(tmp_path))
    assert (matrix.collect(), catalogue) == ([(1, 40, 2, 1, 0)], SMALL_CATALOGUE)


@pytest.mark.parametrize(
    "header",
    [
        HEADER.replace("lithium", "Lithium"),
        HEADER.replace("sex\tage", "age\tsex"),
        HEADER.replace("\toutcome", ""),
        HEADER.replace("outcome", "outcome\textra"),
    ],
)
def test_header_must_match_catalogue(spark, tmp_path, header):
    write_catalogue(spark, SMALL_CATALOGUE, str(tmp_path))
    (tmp_path / "matrix.tsv").write_text(header)
    with pytest.raises(InputError, match="Header and catalogue disagree"):
        read_matrix(spark, str(tmp_path))


def test_validates_header_of_every_part_file(spark, tmp_path):
    write_catalogue(spark, SMALL_CATALOGUE, str(tmp_path))
    (tmp_path / "matrix.tsv").mkdir()
    (tmp_path / "matrix.tsv" / "a").write_text(HEADER + "1\t40\t2\t1\t0\n" * 3)
    (tmp_path / "matrix.tsv" / "b").write_text(
        HEADER.replace("sex\tage", "age\tsex") + "40\t1\t2\t1\t0"
    )
    with pytest.raises(Exception, match="(?i)header"):
        read_matrix(spark, str(tmp_path))[0].collect()


def test_catalogue_requires_all_three_predictor_lists(spark, tmp_path):
    (tmp_path / "predictors.yaml").write_text('{"drugs": []}')
    with pytest.raises(InputError, match="must hold the lists"):
        read_catalogue(spark, str(tmp_path))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_dense_matrix_matches_sparse_matrix(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = []
    for row in collect_sorted_rows(run_sql(matrix_sql.MATRIX_SPARSE_VECTORS, folder)):
        values_by_index = dict(zip(row["indices"], row["cells"]))
        expected.append(
            (
                *[values_by_index.get(index, 0) for index in range(row["size"])],
                row["outcome"],
            )
        )
    dense_df = matrix_wide_table(spark, folder)
    assert sorted(dense_df.collect()) == sorted(expected)
    assert dense_df.columns[:3] + dense_df.columns[-1:] == [
        "sex",
        "age",
        "events",
        "outcome",
    ]
    assert len({name.lower() for name in dense_df.columns}) == len(dense_df.columns)
