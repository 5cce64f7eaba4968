"""Tests for the LSH forest and connected components, checked against all-pairs comparison."""

import random
from itertools import combinations

from riskweave.llm import queries, queries_sql
from riskweave.llm.components import connected_components
from riskweave.llm.near_dedup import LshForest
from riskweave.storage import scratch_tables
from tests.llm.support import (
    make_documents_df,
    generate_near_duplicates,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_near_dedup(texts, shingle_size, threshold_percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            (*w[i : i + shingle_size],)
            for i in range(max(len(w) - shingle_size + 1, 1))
            if w
        }
        for w in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    labels = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingles), labels[i], labels[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def test_clusters_match_all_pairs_reference(spark):
    edit_chain = [generate_text(1, 300)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 5))
    frequent_text = generate_text(2, 200)
    boilerplate = generate_text(3, 80)
    long_text = generate_text(4, 40_000)
    boundary_text = generate_text(5, 14)
    texts = [
        *edit_chain,
        *(apply_random_edits(frequent_text, seed, 1) for seed in range(300)),
        *(
            apply_random_edits(frequent_text, seed, 4 + seed % 3)
            for seed in range(300, 330)
        ),
        *[frequent_text] * 50,
        *(f"{boilerplate} {generate_text(seed, 25)}" for seed in range(100, 200)),
        *(f"{boilerplate} {generate_text(seed, 25)} more" for seed in range(100, 110)),
        *(long_text, apply_random_edits(long_text, 0, 100)),
        *(boundary_text.rsplit(" ", n)[0] for n in (0, 2, 4)),
        *(
            "Two Words",
            "two\x0b\twords ",
            "two words",
            "two",
            "É",
            "é",
            None,
            "",
            " \n",
            "",
        ),
    ]
    random.Random(0).shuffle(texts)
    marked_df = LshForest(region_size=16).mark_copies(make_documents_df(spark, texts))
    assert collect_sorted_rows(marked_df.drop("text")) == reference_near_dedup(
        texts, 5, 80
    )


def test_many_near_duplicates_matching_only_the_original_form_one_cluster(spark):
    docs = make_documents_df(spark, generate_near_duplicates(8000, n_edits=7))
    marked_df = LshForest(shingle_words=3, threshold=0.85).mark_copies(docs)
    assert collect_sorted_rows(marked_df.groupBy("component_id").count()) == [(0, 8001)]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(6, 100)
    docs = make_documents_df(
        spark, [(None, text), (4, text), (4, text), (9, text + " more"), (3, "other")]
    )
    docs = with_conflicting_columns(docs, "kept", "component", "n_shingles", "variant")
    assert collect_sorted_rows(
        LshForest().mark_copies(docs), "doc_id", "component_id", "kept", "variant"
    ) == [
        (None, None, True, "variant"),
        (3, 3, True, "variant"),
        (4, 4, True, "variant"),
        (4, 4, True, "variant"),
        (9, 4, False, "variant"),
    ]


def test_handles_empty_input(spark):
    assert LshForest().mark_copies(make_documents_df(spark, [])).collect() == []


def test_finds_components_of_path_and_star_graphs_across_partitions(unmerged_spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    edges_df = unmerged_spark.createDataFrame(edges, "a long, b long").repartition(8)
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(unmerged_spark) as store:
        actual = dict(connected_components(edges_df, store).collect())
    assert actual == {node: label for node, label in labels.items() if label != node}


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_sql(queries_sql.NEAR_COPIES, small_tables)
    assert_same_table(queries.near_copies(spark, small_tables), expected)
