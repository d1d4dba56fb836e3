from tests.llm.support import (
    LONG_DOC_ID,
    by_id,
    documents,
    make_edge_case_texts,
    prose,
    run_duckdb_query,
)
from tests.support import assert_same_rows
from visitrisk.llm.quality_rules import QualityThresholds, judge_quality, remove_lines
from visitrisk.llm.queries import quality_verdicts, read_table
from visitrisk.llm.queries_sql import WORD_STATISTICS
from visitrisk.sources.literals import create_literal_df


def assert_statistics(quality_df, docs_df):
    expected = run_duckdb_query(WORD_STATISTICS, documents=docs_df)
    assert_same_rows(quality_df.select(*expected.column_names), expected)
    assert quality_df.where("kept != (NOT base_failed AND NOT depleted)").isEmpty()


def test_statistics_match_duckdb_on_sample_documents(spark, data_dir):
    assert_statistics(
        quality_verdicts(spark, data_dir), read_table(spark, data_dir, "documents")
    )


def test_handles_edge_cases_and_empty_input(spark, odd, no_documents):
    quality_df = judge_quality(odd)
    assert_statistics(quality_df, documents(spark, make_edge_case_texts().items()))
    assert set(by_id(quality_df.where("kept"))) == {
        -(2**63),
        105,
        106,
        LONG_DOC_ID,
        2**63 - 1,
    }
    assert judge_quality(no_documents).collect() == []


def test_known_statistics_and_threshold_boundaries(spark):
    repeated_passage = prose(15, "half")
    texts = ["a b c é#\na b c é#\n \n \nA b <c>", prose(49, 1), prose(50, 2)]
    texts += [
        f"{repeated_passage} {prose(30, 3)} {repeated_passage}",
        f"{repeated_passage} {prose(29, 4)} {repeated_passage}",
    ]
    actual = sorted(judge_quality(documents(spark, enumerate(texts))).collect())
    assert actual[0][1:6] == (11, 15, 4, 1, 8)
    assert [row.base_failed for row in actual] == [True, True, False, False, True]


def test_boilerplate_detection_counts_distinct_documents_per_host(spark):
    footer = prose(30, "footer")
    rare_line = "a line of only three documents"
    rows = [(n, f"{prose(40, n)}\n\n{footer} 202{n}", None) for n in range(3)]
    rows += [
        (
            3,
            f" {footer.replace('a', 'A').replace(' ', '  ')} 1999\r\n{prose(31, 3)}",
            None,
        )
    ]
    rows += [(4, f"{footer} 2000\n{prose(30, 4)}", None)]
    rows += [
        (10 + n, f"{rare_line}\n{prose(80, n)}\n{rare_line}", None) for n in range(3)
    ]
    rows += [(20 + n, prose(60, "copied"), None) for n in range(9)]
    rows += [
        (30 + n, f"{prose(60, n)}\n{footer if n < 4 else ''} 2020", "large host")
        for n in range(20)
    ]
    thresholds = QualityThresholds(max_line_documents=3, max_line_share=0.2)
    actual = by_id(judge_quality(documents(spark, rows), thresholds))
    removed_lines = {
        doc_id: row.removed_lines
        for doc_id, row in actual.items()
        if row.removed_lines and doc_id < 34
    }
    assert removed_lines == {0: [2], 1: [2], 2: [2], 3: [0], 4: [0]}
    assert [doc_id for doc_id, row in actual.items() if not row.kept] == [4]
    assert (actual[4].depleted, actual[4].removed_words) == (True, 31)


def test_remove_lines_preserves_remaining_lines(spark):
    cases = [("a\n\nb\r\na\n", [0, 2]), ("a", [0]), ("a\n", []), (None, [])]
    df = create_literal_df(spark, cases, "text string, numbers array<bigint>")
    assert [
        text for (text,) in df.select(remove_lines("text", "numbers")).collect()
    ] == ["\na\n", "", "a\n", None]
