"""End-to-end tests of the five pipeline stages, on synthetic documents with one case per stage."""

import corpus_pipeline
from riskweave.sources.tables import read_table, write_table
from riskweave.storage import checkpoint_columnar
from tests.llm.support import (
    make_documents_df,
    generate_near_duplicates,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "n_shingles",
    "contaminated",
    "variant",
    "own:score",
    "doc",
)


def write_tables(spark, data_dir, docs, labels, items):
    tables = {
        "documents": (docs, "doc_id long, text string, source string"),
        "labels": (labels, "doc_id long, toxic int"),
        "benchmark": (items, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        df = with_conflicting_columns(
            spark.createDataFrame(rows, schema), *CONFLICTING_COLUMNS
        )
        write_table(df.coalesce(2), data_dir, name)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    item = generate_text(0, 30)
    data_dir = str(tmp_path)
    texts = {
        i: generate_text(i, 80, 300) + " grobwit" * 3 * (i % 8 == 0)
        for i in range(1, 161)
    }
    texts |= {
        201: texts[1].replace("a", "A"),
        202: texts[2] + " more",
        203: f"see {item} here",
    }
    texts |= {
        204: None,
        205: "",
        206: generate_text(206, 50_000, 300),
        None: generate_text(207, 80, 300),
    }
    docs = [(i, text, ("a", "b", None)[(i or 0) % 3]) for i, text in texts.items()]
    labels = [(i, int(i % 8 == 0)) for i in range(1, 121)]
    write_tables(spark, data_dir, [*docs, docs[4]], labels, [(0, item)])

    df = read_table(spark, data_dir, "documents")
    expected = collect_sorted_rows(df)
    dropped_ids_by_stage = [range(8, 161, 8), [1, 5, 204], [202], [203]]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        filtered_df = checkpoint_columnar(stage(spark, df, data_dir))
        for doc_id in ids:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        assert (filtered_df.columns, collect_sorted_rows(filtered_df)) == (
            df.columns,
            expected,
        )
        df = filtered_df

    samples = corpus_pipeline.mix_sources(spark, df, data_dir).collect()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    n_words = sum(len(row[1].split()) for row in expected)
    assert abs(sum(sample.tokens for sample in samples) - 1.5 * n_words) <= 1.5
    assert all(sample.text == texts[sample.doc_id] for sample in samples)


def test_keeps_one_document_from_large_near_duplicate_cluster(spark, tmp_path):
    docs = make_documents_df(spark, generate_near_duplicates(5000, n_edits=6))
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,)]


def test_handles_empty_inputs(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
