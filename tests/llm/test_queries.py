"""Tests for the corpus queries and pipeline on sample data, edge-case rows and empty tables."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from flowsieve.llm import queries, queries_sql
from flowsieve.storage import materialize
from tests.llm.brute_force import (
    article_text,
    hamming_clusters,
    packed,
    simhash,
    token_ids,
)
from tests.llm.made_up import make_corpus, sort_rows, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, sample_data_dir, read_pandas_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


@pytest.fixture(scope="module")
def small_dir():
    return sample_data_dir("sf0.001")


def read_document_texts(data_dir: str) -> pd.Series:
    return (
        read_pandas_table(data_dir, "documents").set_index("doc_id").text.sort_index()
    )


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toPandas().set_index(df.columns[0]).sort_index()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def write_corpus(spark, output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        make_corpus(spark, tables.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.license_notices, queries_sql.EXACT_LICENSE_PHRASES),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
    ],
    ids=["licenses", "urls", "exact duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    expected = run_sql(statement, sample_dir)
    assert_same_rows(query(spark, sample_dir).select(expected.column_names), expected)


def test_token_queries_match_reference_tokenizer(spark, small_dir):
    texts = read_document_texts(small_dir)
    expected_ids = [token_ids(queries.BYTE_TOKENIZER, text) for text in texts]
    counts = to_pandas_by_id(queries.token_counts(spark, small_dir))
    assert list(counts.n_tokens) == list(map(len, expected_ids)) and list(
        counts.over_limit
    ) == list(counts.n_tokens > 512)
    round_trip = to_pandas_by_id(queries.token_round_trip(spark, small_dir))
    assert list(round_trip.ids_sha256) == [
        hashlib.sha256(packed(ids)).hexdigest() for ids in expected_ids
    ]
    assert list(round_trip.decoded_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]

    expected_ids = [[*token_ids(queries.WORD_TOKENIZER, text), 2] for text in texts]
    files = to_pandas_by_id(queries.token_files(spark, small_dir))
    assert list(files.ids_crc32) == [zlib.crc32(packed(ids)) for ids in expected_ids]
    assert (
        list(files.start + files.n_tokens) == list(accumulate(map(len, expected_ids)))
        and files.start.iloc[0] == 0
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    result = to_pandas_by_id(queries.document_languages(spark, sample_dir))
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.index
    ]
    labels = (
        read_pandas_table(sample_dir, "documents").set_index("doc_id").lang.sort_index()
    )
    assert (result.lang_pred == labels)[result.held_out].mean() >= 0.99


def test_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(text.split())
        for text in read_pandas_table(sample_dir, "benchmark").text
    ]
    expected = [
        any(item in " ".join(text.split()) for item in items)
        for text in read_document_texts(sample_dir)
    ]
    assert list(
        to_pandas_by_id(queries.benchmark_leaks(spark, sample_dir)).contaminated
    ) == expected and any(expected)


def test_near_duplicate_classes_match_brute_force(spark, sample_dir):
    fingerprints = read_document_texts(sample_dir).map(simhash).to_dict()
    result = to_pandas_by_id(queries.near_duplicate_classes(spark, sample_dir))
    assert result.fingerprint.to_dict() == {
        doc_id: f"{fingerprint:016x}" for doc_id, fingerprint in fingerprints.items()
    }
    assert result.component_id.to_dict() == hamming_clusters(fingerprints, 2)


def test_main_texts_match_article_text(spark):
    pages = read_pandas_table(sample_data_dir("sf0.1"), "pages").sort_values("page_id")
    result = to_pandas_by_id(queries.main_texts(spark, sample_data_dir("sf0.1")))
    assert list(result.text) == list(map(article_text, pages.html))
    assert list(result.n_chars) == list(map(len, result.text)) and list(
        result.url
    ) == list(pages.url)


@pytest.mark.parametrize(
    "query",
    [
        queries.license_notices,
        queries.token_counts,
        queries.benchmark_leaks,
        queries.token_files,
        queries.document_languages,
        queries.url_verdicts,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path)).collect() == []


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    original_text = generate_text("original", 400)
    clean_rows = [(100 + n, generate_text(n, 60)) for n in range(20)] + [
        (200, original_text)
    ]
    whitespace_duplicate = (201, original_text.replace(" ", "", 3))
    uppercase_duplicate = (202, original_text.upper())
    contaminated_row = (203, f"{generate_text(-1, 9)} {benchmark_text}")
    valid_edge_rows = [
        row
        for row in make_edge_case_rows()
        if row[0] in (None, 4, 2**63 - 1) and row[1]
    ]
    rows = [
        (*row, "ka")
        for row in (
            *clean_rows,
            whitespace_duplicate,
            uppercase_duplicate,
            contaminated_row,
        )
    ] + [(*row, None) for row in make_edge_case_rows()]
    data_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, benchmark_text), (None, None)]
    )

    unique_rows = [*clean_rows, *set(valid_edge_rows)]
    expected_by_stage = [
        [
            *clean_rows,
            *valid_edge_rows,
            whitespace_duplicate,
            uppercase_duplicate,
            contaminated_row,
        ],
        [*unique_rows, uppercase_duplicate, contaminated_row],
        [*unique_rows, contaminated_row],
        unique_rows,
    ]
    docs_df = source_df = queries.read_corpus_table(spark, data_dir)
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes, name
        assert sort_rows(row[:2] for row in docs_df.collect()) == sort_rows(
            expected
        ), name
    encoded_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .select("doc_id", "token_ids")
        .collect()
    )
    expected = [
        (doc_id, packed(token_ids(queries.BYTE_TOKENIZER, text)))
        for doc_id, text in unique_rows
    ]
    assert sort_rows(encoded_rows) == sort_rows(expected)
