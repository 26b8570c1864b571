"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from lodgelens.llm import bpe, recipe
from lodgelens.llm.frames import materialize
from lodgelens.sources.tables import create_small_df
from tests.llm import corpora
from tests.llm.corpora import generate_text, read_sample_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic word that marks a test document as toxic.
TOXIC_WORD = "wyxqua"
FOOTER = "All rights are reserved by the owner."


def documents(spark, texts):
    rows = [
        (
            doc_id,
            text,
            None,
            None if doc_id == 1 else "web",
            None if text is None else len(text),
        )
        for doc_id, text in texts
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture
def labelled(spark, tmp_path) -> str:
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)]
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


@pytest.mark.usefixtures("either_join")
def test_each_stage_processes_previous_stage_output(spark, labelled):
    long_text = generate_text(900, 30_000)
    texts = [
        (doc_id, generate_text(doc_id) + (f" {TOXIC_WORD}" if doc_id % 4 == 0 else ""))
        for doc_id in range(104)
    ]
    texts += [
        (200, f"{generate_text(200)}\n{FOOTER}"),
        (201, f"{FOOTER[:-1]}!\n{generate_text(201)}"),
        (202, generate_text(2)),
    ]
    texts += [
        (203, long_text),
        (204, long_text.upper()),
        (205, None),
        (206, ""),
        (207, generate_text(207)),
        (207, generate_text(207)),
    ]
    docs = corpora.with_clashing_columns(
        documents(spark, [*texts, (None, generate_text(208))]),
        "score",
        "size",
        "copies",
    )

    *filters, (_, tokenize) = corpus_pipeline.PIPELINE_STAGES
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in filters:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, labelled))
        assert docs.dtypes == input_dtypes
        corpora.assert_clashing_columns_preserved(docs)
        rows = docs.collect()
        assert {(row.score, row.size, row.copies) for row in rows} == {
            ("score", "size", "copies")
        }
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        id_counts.append(Counter(row.doc_id for row in rows))

    assert id_counts[0] - id_counts[1] == Counter(range(0, 104, 4))
    assert id_counts[1] - id_counts[2] == Counter([202])
    assert id_counts[2] - id_counts[3] == Counter([204, 206, 207])
    assert (
        set(id_counts[3]) - set(id_counts[4]) == {205}
        and set(id_counts[4].values()) == {1, 2}
        and id_counts[4][1] == 2
    )
    assert {row.text for row in rows if row.doc_id == 201} == {generate_text(201)}

    encoding = bpe.BytePairVocabulary.from_rank_file(
        recipe.resolve_tokenizer_path(recipe.BPE_RANKS_FILE)
    ).encoding()
    decoded = Counter(
        (row.doc_id, encoding.decode(row.token_ids))
        for row in tokenize(spark, docs, labelled).collect()
    )
    assert decoded == Counter((row.doc_id, row.text) for row in rows)


@pytest.mark.parametrize("texts", [[], [(None, None)]], ids=["no rows", "all null"])
def test_empty_or_null_corpus_returns_no_rows(spark, labelled, texts):
    documents(spark, texts).write.parquet(f"{labelled}/documents.parquet")
    assert corpus_pipeline.run(spark, labelled).collect() == []


def test_end_to_end_removes_duplicates_and_most_toxic_documents(
    spark, medium_data, tmp_path
):
    corpus_pipeline.main([medium_data, str(tmp_path / "tokens")])
    result = spark.read.parquet(str(tmp_path / "tokens")).drop("token_ids").collect()
    id_counts = Counter(row.doc_id for row in result)
    assert set(id_counts.values()) == {1, 2}
    assert len({row.decoded_sha256 for row in result}) == len(id_counts) > 700
    toxic_ids = {
        label["doc_id"]
        for label in read_sample_rows(medium_data, "labels")
        if label["toxic"]
    }
    assert len(toxic_ids & set(id_counts)) < 0.3 * len(toxic_ids)
    input_hashes = {
        hashlib.sha256(row["text"].encode()).hexdigest()
        for row in read_sample_rows(medium_data, "documents")
    }
    assert 0 < sum(row.decoded_sha256 in input_hashes for row in result) < len(result)
