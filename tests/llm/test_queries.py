"""Tests for the built-in queries and the pipeline on the sample corpus and edge-case corpora."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

import corpus_pipeline
from paytally.llm import queries, sql
from paytally.llm.corpus import read_table
from paytally.session import materialize_as_table
from tests.llm.corpora import (
    collect_by_id,
    deduplicate_texts_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.llm.test_near_dedup import brute_force_near_dedup, apply_random_edits
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_dataframe,
    get_sample_folder,
    values,
)

QUERIES = [
    queries.packing,
    queries.exact_dedup,
    queries.license_scan,
    queries.near_dedup,
    queries.toxicity,
    queries.substring_dedup,
    queries.quality,
    queries.secret_scan,
    queries.decontamination,
    queries.sharding,
]


def write_corpus(spark, folder, rows, labels=(), items=()) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_dataframe(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    create_dataframe(spark, "item_id bigint, text string", items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_null_and_empty_texts_return_one_row_per_document(spark, tmp_path, query):
    folder = write_corpus(
        spark, tmp_path, [(1, None), (2, "")], [(1, 1), (2, 0)], [(1, "word")]
    )
    assert collect_by_id(query(spark, folder)).keys() == {1, 2}


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, sql.EQUAL_TEXT_GROUPS),
        (queries.substring_dedup, sql.WORDS_WITHOUT_REPEATED_WINDOWS),
    ],
    ids=["exact_dedup", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, query, statement):
    folder = get_sample_folder("sf0.01")
    assert_matches_sql(query(spark, folder), folder, statement)


def test_near_dedup_matches_brute_force_on_sample(spark):
    folder = get_sample_folder("sf0.01")
    texts = deduplicate_texts_by_id(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    assert collect_by_id(queries.near_dedup(spark, folder)) == brute_force_near_dedup(
        texts, 4
    )


def test_packing_efficiency_exceeds_99_percent_on_sample(spark):
    packed_df = queries.packing(spark, get_sample_folder("sf0.01"))
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert 0.99 < num_tokens / (2048 * num_sequences) <= 1


def test_predicts_toxicity_for_held_out_documents(spark):
    folder = get_sample_folder("sf0.1")
    labelled_df = queries.toxicity(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    rows = labelled_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = to_multiset(
        *[(row.toxic, row.predicted) for row in rows if row.held_out]
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_quality_predictions_match_unseen_labels(spark):
    folder = get_sample_folder("sf0.01")
    labelled_df = queries.quality(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = values(labelled_df, "quality", "predicted")
    assert (
        confusion_matrix[1, 1] > 99 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 19 * confusion_matrix[0, 1]
    )


def test_reports_match_hand_computed_values(spark, tmp_path):
    # The token and username are fake test values.
    text = f"é CC BY-SA, all rights reserved. user=me token={'ab' * 16}"
    folder = write_corpus(
        spark, tmp_path, [(1, text)], items=[(9, "User: me"), (10, "É"), (11, "é")]
    )
    assert values(queries.license_scan(spark, folder)) == to_multiset(
        (1, 11, 2, 1, 4, "cc-by,reserved", "cc-by,cc-by-sa,reserved", 1.0)
    )
    assert values(queries.secret_scan(spark, folder)) == to_multiset(
        (
            1,
            1,
            0,
            1,
            sha256("assign:41:79,hex:47:79"),
            "user:38:40,assign:41:79,hex:47:79",
        )
    )
    assert values(queries.decontamination(spark, folder)) == to_multiset(
        (1, 11, 3, 2, sha256("11,9"), True, 0)
    )
    assert values(queries.sharding(spark, folder)) == to_multiset(
        (1, 81, zlib.crc32(text.encode()), "bytes", 0, 0, None)
    )


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    # The keys and passwords are fake test values.
    rows = [
        (1, '😀 "API_Key" : "AKIAMADEUP000000" my_passwd=made-up!'),
        (2, "a_secret=made.up8"),
    ]
    doc1_spans = "assign:3:31,access:15:31"
    doc2_spans = "assign:2:17"
    result_df = queries.secret_scan(spark, write_corpus(spark, tmp_path, rows))
    assert values(result_df.drop("spans")) == to_multiset(
        (1, 1, 1, 0, sha256(doc1_spans)), (2, 1, 0, 0, sha256(doc2_spans))
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    rows = with_edge_case_rows(
        generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 90)
        for n in range(200)
    )
    rows += [
        (300, generate_toxic_text(300)),
        (301, generate_text(1, 90).replace(" ", "\n")),
        (302, apply_random_edits(generate_text(2, 90), 1, 0)),
        (303, f"{generate_text(303, 40)} {generate_text(900, 10)}"),
        (304, f"{generate_text(304, 40)} {generate_text(900, 9)}"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    folder = write_corpus(spark, tmp_path, rows, labels, [(1, generate_text(900, 30))])
    docs_df = read_table(spark, folder, "documents")
    expected_ids = set(deduplicate_texts_by_id(rows))
    dropped_ids_by_stage = {
        "toxicity": {*range(0, 200, 5), 300},
        "exact_dedup": {301, 9001, 2**62},
        "near_dedup": {302},
        "decontamination": {303},
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize_as_table(stage(spark, docs_df, folder))
        expected_ids -= dropped_ids_by_stage[name]
        assert filtered_df.dtypes == docs_df.dtypes and values(filtered_df) <= values(
            docs_df
        )
        assert collect_by_id(filtered_df).keys() == expected_ids
        docs_df = filtered_df
    assert (
        collect_by_id(packing_stage(spark, docs_df, folder).where("start = 0")).keys()
        == expected_ids
    )
