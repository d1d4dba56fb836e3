import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_DOC_ID,
    by_id,
    documents,
    make_edge_case_texts,
    prose,
)
from visitrisk.llm.queries import PACKING_TOKENIZER
from visitrisk.llm.tables import keep
from visitrisk.llm.tokenizer import tokenizer_path
from visitrisk.sources.literals import create_literal_df

FOOTER = "subscribe to our letter today."
PASSAGE = prose(60, "passage", line_words=99)
CLEAN_DOCS = {doc_id: prose(120 + doc_id, doc_id) for doc_id in range(40)}
# Synthetic spam, duplicates and fragments, each targeting a specific pipeline stage.
SPAM_DOCS = {200 + n: prose(90, 200 + n).replace(" ", "$$$ ") for n in range(16)}
INJECTED_DOCS = {
    50: "too short",
    51: " ".join(["buy it now"] * 40),
    52: CLEAN_DOCS[20],
    53: f"{CLEAN_DOCS[21]} and so on",
    54: f"{prose(70, 54)} {PASSAGE} {prose(70, 154)}",
    55: f"{prose(70, 55)} {PASSAGE} {prose(70, 155)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        {
            doc_id: f"{text}\n{FOOTER}" if doc_id < 10 else text
            for doc_id, text in CLEAN_DOCS.items()
        }
        | SPAM_DOCS
        | INJECTED_DOCS
    )
    docs_df = documents(spark, texts.items()).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *SPAM_DOCS]
        if doc_id % 4
    ]
    create_literal_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_filters_at_each_stage_and_packs_remaining_documents(
    spark, folder, monkeypatch
):
    stage_outputs = []

    def capture_output(stage):
        def wrapper(*args):
            stage_outputs.append(keep(stage(*args)))
            return stage_outputs[-1]

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_output(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sequences = corpus_pipeline.run(spark, folder).collect()
    assert all(
        df.columns == ["doc_id", "text", "source", "lang", "n_chars"]
        for df in stage_outputs[:4]
    )
    after_rules, after_classifier, after_jaccard, after_substring_dedup = map(
        by_id, stage_outputs[:4]
    )
    assert set(after_rules) == {*CLEAN_DOCS, *SPAM_DOCS, 52, 53, 54, 55}
    assert set(after_classifier) == {*CLEAN_DOCS, 52, 53, 54, 55}
    assert set(after_jaccard) == set(after_substring_dedup) == {*CLEAN_DOCS, 54, 55}
    assert {
        doc_id: after_substring_dedup[doc_id].text for doc_id in [*CLEAN_DOCS, 54]
    } == CLEAN_DOCS | {54: INJECTED_DOCS[54]}
    assert len(after_substring_dedup[55].text.split()) <= 200 - 24
    assert all(
        row.n_chars == len(row.text)
        for row in [*after_rules.values(), *after_substring_dedup.values()]
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokens_by_id = {}
    for row in sequences:
        tokens_by_id.update(
            zip(
                row.doc_ids,
                map(
                    list,
                    np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)),
                ),
            )
        )
    assert tokens_by_id == {
        doc_id: [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        for doc_id, row in after_substring_dedup.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_of_edge_case_documents(
    spark, odd, folder, name, stage
):
    result_df = stage(spark, odd, folder)
    actual = by_id(result_df)
    assert result_df.dtypes == odd.dtypes
    assert all(
        actual[doc_id].text == make_edge_case_texts()[doc_id]
        for doc_id in (105, 106, LONG_DOC_ID)
    )
    assert {
        row[column] for row in actual.values() for column in CONFLICTING_COLUMNS
    } == {"own"}
    assert (
        {100, 101, 102}.isdisjoint(actual)
        if name.startswith("quality")
        else actual.keys() == make_edge_case_texts().keys()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, no_documents, folder, stage):
    assert stage(spark, no_documents, folder).collect() == []
