"""Tests for the CRF against brute-force enumeration, and for toxicity scores on held-out data."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from riskweave.llm import queries
from riskweave.llm.chain_crf import ChainCrf
from riskweave.llm.toxicity import ToxicityModel
from riskweave.sources.tables import read_table, write_table
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import pairwise_auc, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words that stand in for insults.
INSULTS = ["grobwit", "zörf", "blaggard"]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(600):
        words = generate_text(doc_id, rng.randrange(20, 200), vocabulary=300).split()
        for _ in range(2 + len(words) // 50 if doc_id % 6 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    labels += [(0, 0), (1, None), (None, 1), (9999, 1)]
    return ToxicityModel.fit(
        make_documents_df(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_forward_backward_matches_brute_force_enumeration(length):
    scores = np.random.default_rng(length).normal(0, 2, length)
    is_first = np.isin(np.arange(length), [0, 4, 5])
    tags = np.array(list(product([0, 1], repeat=length)))
    pairs = tags * np.roll(tags, 1, axis=1) * ~is_first
    weights = np.exp(tags @ scores + 1.7 * pairs.sum(axis=1))

    posterior = ChainCrf(np.zeros(0), coupling=1.7).posterior(scores, is_first)
    np.testing.assert_allclose(posterior.marginals, weights @ tags / weights.sum())
    np.testing.assert_allclose(
        posterior.pair_marginals, weights @ pairs / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_fit_learns_coupling_between_adjacent_tags():
    rng = np.random.default_rng(2)
    tags = np.repeat(rng.random(800) < 0.3, 5)
    features = np.column_stack(
        [np.ones(len(tags)), tags + rng.normal(0, 0.7, len(tags))]
    )
    is_first = np.arange(len(tags)) % 100 == 0
    crf = ChainCrf.fit(features, tags, is_first)
    marginals = crf.posterior(features @ crf.weights, is_first).marginals
    assert crf.coupling > 3
    assert marginals.sum() == pytest.approx(tags.sum(), rel=0.02)
    assert (
        np.mean((marginals > 0.5) == tags)
        > np.mean((features[:, 1] > 0.9) == tags) + 0.08
    )


def test_spans_use_code_point_offsets(spark, model):
    text = f"😀 Überall {generate_text(1, 9, 300)} ZÖRF grobwit, {generate_text(2, 9, 300)} blaggard!"
    result = collect_by_id(model.score(make_documents_df(spark, ["é zörf", text])))[1]
    assert result.score > 0.9
    assert [text[start:end] for start, end, _ in result.toxic_spans] == [
        "ZÖRF grobwit",
        "blaggard",
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    clean_text = generate_text(3, 100_000, 300)
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, clean_text),
        (None, clean_text + " grobwit" * 2000),
    ]
    scored_df = model.score(
        with_conflicting_columns(make_documents_df(spark, rows), "score", "toxic")
    )
    assert collect_sorted_rows(
        scored_df.selectExpr("doc_id", "round(score)", "size(toxic_spans)", "toxic")
    ) == [
        (None, 1, 1, "toxic"),
        *((doc_id, 0, 0, "toxic") for doc_id in (1, 2, 2, 3)),
    ]
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([0] * 9, 0.0), ([1] * 9, 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_documents_df(
        spark, [None, *(generate_text(seed, 30, 20) for seed in range(8))]
    )
    fitted_model = ToxicityModel.fit(
        docs_df, spark.createDataFrame([*enumerate(labels)], LABELS_SCHEMA)
    )
    (actual,) = {row.score for row in fitted_model.score(docs_df).collect()}
    assert actual == pytest.approx(score, abs=0.05)


def test_classifies_held_out_documents(spark, medium_tables):
    labels_df = read_table(spark, medium_tables, "labels")
    scored_pdf = (
        queries.toxicity_scores(spark, medium_tables)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    # About 5% of the documents labeled toxic are junk text with no toxic words.
    assert pairwise_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.95
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.92
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.005


def test_held_out_labels_do_not_leak_into_training(spark, tiny_tables, tmp_path):
    flip_expr = "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, tiny_tables, "labels").selectExpr("doc_id", flip_expr)
    write_table(labels_df, str(tmp_path), "labels")
    write_table(read_table(spark, tiny_tables, "documents"), str(tmp_path), "documents")
    baseline, flipped = (
        collect_by_id(queries.toxicity_scores(spark, str(f)))
        for f in (tiny_tables, tmp_path)
    )
    assert [baseline[i].score for i in baseline] == pytest.approx(
        [flipped[i].score for i in baseline]
    )
