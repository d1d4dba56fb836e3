"""Synthetic text and edge-case documents that every corpus operator must handle."""

import random

import duckdb

from visitrisk.sources.literals import create_literal_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "kept",
    "score",
    "length",
    "rank",
    "ids",
    "size",
    "host",
    "first",
    "digest",
    "rest",
    "n_tokens",
    "component_id",
    "removed_lines",
    "first_runs",
    "quality",
    "rule",
    "_route",
    "column_2",
    "a.b",
)
LONG_DOC_ID = 109


def prose(words, seed, line_words=40):
    """Generate sentences of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, words + 1):
        word = "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 9)))
        parts.append(
            word
            + (
                ".\n"
                if position % line_words == 0
                else ". " if position % 8 == 0 else " "
            )
        )
    return "".join(parts).rstrip()


def make_edge_case_texts():
    """Return the texts expected from ``make_edge_case_documents`` after deduplication, keyed by id."""
    return {
        -(2**63): prose(60, "lowest id"),
        100: None,
        101: "",
        102: " \t\r\n\x0b\x0c\n",
        103: "word",
        104: "Ünï cödé  ΣΑΣ İ 🙂🙂\x00\x1c x\u0085 y  z <|endoftext|> it's 12.5,é.",
        105: prose(70, "repeated row"),
        106: "zz " + prose(70, "greater of two"),
        107: "".join(
            random.Random(1).choices("天地玄黄宇宙洪荒日月盈昃辰宿列张", k=700)
        ),
        108: "a" * 5000,
        LONG_DOC_ID: prose(30_000, "long"),
        2**63 - 1: prose(60, "highest id"),
    }


def make_edge_case_documents(spark):
    """Create documents with null, blank and long texts, null and duplicate ids, and conflicting column names."""
    texts = make_edge_case_texts()
    rows = [
        *texts.items(),
        (None, prose(70, "no id")),
        (105, texts[105]),
        (106, "a lesser text"),
        (106, None),
    ]
    return add_conflicting_columns(documents(spark, rows))


def add_conflicting_columns(rows):
    return rows.selectExpr("*", *[f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS])


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return create_literal_df(spark, rows, "doc_id bigint, text string, source string")


def by_id(rows):
    """Collect a DataFrame into a dict keyed by its first column, which must be unique."""
    collected = rows.collect()
    rows_by_id = {row[0]: row for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id


def run_duckdb_query(query, **tables):
    """Run DuckDB SQL on DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def compute_expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
