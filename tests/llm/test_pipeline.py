import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from anteroom.scale.lineage import materialize_to_disk
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    assert_preserves_input_columns,
    documents,
    generate_text_from_alphabet,
)
from tests.support import make_arrow_table, to_multiset, rows_in

ALPHABET_BY_LANGUAGE = {"en": "abcdef", "fr": "uvwxyz"}
BENCHMARK_QUESTION = generate_text_from_alphabet("question", "mnopq", 20)
CLEAN_DOCUMENTS = [
    (n, generate_text_from_alphabet(n, ALPHABET_BY_LANGUAGE[lang], 80), lang, "blog")
    for n, lang in enumerate(["en"] * 160 + ["fr"] * 20)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("pipeline")
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, [(1, BENCHMARK_QUESTION)]),
        path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table(
            LABELS_SCHEMA, [(row[0], 1, 0) for row in CLEAN_DOCUMENTS[::2]]
        ),
        path / "labels.parquet",
    )
    return str(path)


def test_each_stage_filters_its_target_rows_and_preserves_clean_documents(
    spark, folder
):
    low_quality = [
        (None, None),
        (1000, ""),
        (1001, "too short"),
        (1002, "again " * 50_000),
    ]
    duplicates = [
        CLEAN_DOCUMENTS[0],
        (2000, CLEAN_DOCUMENTS[1][1]),
        (None, f"{CLEAN_DOCUMENTS[2][1]} and more"),
    ]
    contaminated = [
        (
            3000,
            f"{generate_text_from_alphabet('tainted', 'abcdef')} {BENCHMARK_QUESTION}",
        )
    ]
    with_footer = [
        (n, f"{text}\nShare this post", *rest) for n, text, *rest in CLEAN_DOCUMENTS
    ]
    input_df = docs = documents(
        spark, with_footer + low_quality + duplicates + contaminated
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialize_to_disk(stage(spark, docs, folder))
        assert_preserves_input_columns(
            docs, input_df, *["shard"] * (name == "sharding")
        )

    rows_by_stage = {
        name: rows_in(df, "doc_id", "text") for name, df in outputs.items()
    }
    assert rows_by_stage["quality_rules"] == to_multiset(
        row[:2] for row in CLEAN_DOCUMENTS + duplicates + contaminated
    )
    assert rows_by_stage["near_duplicates"] == to_multiset(
        row[:2] for row in CLEAN_DOCUMENTS + contaminated
    )
    assert rows_by_stage["decontamination"] == to_multiset(
        row[:2] for row in CLEAN_DOCUMENTS
    )
    assert (
        rows_by_stage["sharding"]
        == rows_by_stage["mixing"]
        < rows_by_stage["decontamination"]
    )
    language_counts = rows_in(outputs["mixing"], "lang")
    assert (
        language_counts.total() == pytest.approx(0.6 * len(CLEAN_DOCUMENTS), rel=0.15)
        and language_counts["fr",] >= 18
    )


@pytest.mark.parametrize("n_junk", [0, 1])
def test_mixing_keeps_all_rows_for_single_language_with_little_junk(
    spark, tmp_path, n_junk
):
    english_rows = CLEAN_DOCUMENTS[:160]
    junk_rows = [
        (1000 + n, generate_text_from_alphabet(n, "ghijk", 80), "en", "blog")
        for n in range(n_junk)
    ]
    labels = [(row[0], 1, 0) for row in english_rows[::2]] + [
        (row[0], 0, 0) for row in junk_rows
    ]
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), tmp_path / "labels.parquet")
    mixed_df = corpus_pipeline.mix_domains(
        spark, documents(spark, english_rows + junk_rows), str(tmp_path)
    )
    assert rows_in(mixed_df, "doc_id") == to_multiset(
        row[:1] for row in english_rows + junk_rows
    )


def test_pipeline_writes_no_shards_for_empty_input(spark, folder, tmp_path):
    docs = documents(spark, [])
    docs.write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder, str(tmp_path / "shards"))
    assert result.isEmpty() and result.columns == [*docs.columns, "shard"]


def test_mixing_keeps_rare_language_document_with_minimal_effect_on_other_rows(
    spark, tmp_path
):
    base_rows = [
        (n, generate_text_from_alphabet(n, ALPHABET_BY_LANGUAGE[lang], 80), lang)
        for n, lang in enumerate(["en"] * 800 + ["fr"] * 100)
    ]
    rare_row = (5000, generate_text_from_alphabet("rare", "ghijk", 80), "eo")
    pq.write_table(
        make_arrow_table(
            LABELS_SCHEMA, [(row[0], 1, 0) for row in [*base_rows[::2], rare_row]]
        ),
        tmp_path / "labels.parquet",
    )
    ids_before, ids_after = (
        set(
            rows_in(
                corpus_pipeline.mix_domains(
                    spark, documents(spark, rows), str(tmp_path)
                ),
                "doc_id",
            )
        )
        for rows in (base_rows, [*base_rows, rare_row])
    )
    assert (5000,) in ids_after and len(ids_before ^ ids_after) < 0.01 * len(ids_before)


def test_pipeline_keeps_most_documents_for_300_balanced_languages(spark, tmp_path):
    rows = [
        (
            n,
            generate_text_from_alphabet(
                n, "".join(chr(0x4E00 + 5 * n + offset) for offset in range(5))
            ),
            f"l{n}",
        )
        for n in range(300)
    ]
    documents(spark, rows + rows[:5]).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, [(1, BENCHMARK_QUESTION)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, [(n, 1, 0) for n in range(300)]),
        tmp_path / "labels.parquet",
    )
    output_rows = rows_in(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "text", "lang"
    )
    # Domain assignments are soft, so expected token counts differ across languages by a fraction of a percent.
    assert output_rows <= to_multiset(rows) and output_rows.total() >= 290


@pytest.mark.parametrize(
    ("name", "n_without_words"),
    [("near_duplicates", 1), ("decontamination", 3), ("mixing", 0), ("sharding", 3)],
)
def test_downstream_stages_handle_null_empty_and_very_long_texts(
    spark, folder, name, n_without_words
):
    nonempty_rows = [
        CLEAN_DOCUMENTS[0][:3],
        (None, generate_text_from_alphabet("long", "abcdef", 60_000), None),
    ]
    docs = documents(spark, [*nonempty_rows, (7, None), (7, None), (9, "")])
    result = materialize_to_disk(
        dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    )
    assert rows_in(
        result.filter("text <> ''"), "doc_id", "text", "lang"
    ) == to_multiset(nonempty_rows)
    assert result.count() == len(nonempty_rows) + n_without_words
