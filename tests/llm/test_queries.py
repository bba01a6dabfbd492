"""Test the exact corpus queries against their reference SQL."""

import pyarrow.parquet as pq
import pytest

from anteroom.llm import queries, queries_sql
from anteroom.llm.__main__ import main
from tests.llm.support import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, generate_text
from tests.support import make_arrow_table, to_multiset, rows_in, run_sql

REFERENCE_SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.line_quality: queries_sql.LINE_QUALITY,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.fixture(scope="module", params=["sample", "odd texts"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir / "sf0.01"
    passage = generate_text("passage", 60)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a",
        "a a a",
        "a a a a",
        "É é 🙂 #|\nÉ é 🙂 #|\n\n\n",
        "x " * 60,
    ]
    texts += [
        "x " * 120,
        passage,
        passage.upper(),
        passage.replace(" ", "\r\n"),
        f"École, {passage} école_42",
    ]
    texts += [
        f"{generate_text(n, 45 + 5 * n)}\nPage {n} of the  SITE" for n in range(22)
    ]
    texts += [f"{generate_text('article', 90)}\n{'very ' * n}good" for n in range(24)]
    benchmark_rows = [
        (2, passage),
        (10, passage[:200]),
        (3, "ÉCOLE"),
        (4, None),
        (5, "?!"),
        (6, "a a"),
        (6, "42"),
    ]
    path = tmp_path_factory.mktemp("corpus")
    rows = [{"doc_id": index - 3, "text": text} for index, text in enumerate(texts)]
    pq.write_table(make_arrow_table(DOCUMENTS_SCHEMA, rows), path / "documents.parquet")
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, benchmark_rows), path / "benchmark.parquet"
    )
    return path


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, folder, query):
    columns, expected_rows = run_sql(REFERENCE_SQL_BY_QUERY[query], folder)
    result = query(spark, str(folder))
    assert result.columns[: len(columns)] == columns
    assert rows_in(result, *columns) == to_multiset(expected_rows)


def test_embedding_queries_return_expected_ids_for_sample_data(spark, data_dir):
    folder = data_dir / "sf0.01"
    ids = [
        (vec_id,)
        for vec_id in pq.read_table(folder / "embeddings.parquet")["vec_id"].to_pylist()
    ]
    assert rows_in(queries.whitened_embeddings(spark, folder), "vec_id") == to_multiset(
        ids
    )
    assert set(rows_in(queries.hard_negatives(spark, folder), "anchor_id")) == {
        row for row in ids if row[0] % 100 == 0
    }


def test_exact_duplicates_share_a_near_duplicate_class(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select(
        "doc_id", "text"
    )
    classes_df = queries.near_duplicate_classes(spark, data_dir / "sf0.001")
    text_class_counts = rows_in(classes_df.join(docs, "doc_id"), "text", "class_id")
    assert text_class_counts.total() == docs.count() and len(text_class_counts) == len(
        rows_in(docs, "text")
    )


def test_cli_writes_shards_and_saves_reports(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    n_documents = pq.read_metadata(data_dir / "sf0.001/documents.parquet").num_rows
    main(["document_shards", folder, "--output", str(tmp_path / "shards")])
    for query in ("domain_mixture", "importance_sample"):
        main([query, folder, "--save", str(tmp_path / query)])
    assert [spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()] == [
        n_documents
    ] * 3
