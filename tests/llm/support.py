"""Helpers for building small test corpora. All texts are synthetic."""

import random

DOCS_SCHEMA = "doc_id long, text string"


def generate_text(seed, n_words, vocabulary=5000):
    """Generate random words without digits. Texts from different seeds share almost no bigrams."""
    rng = random.Random(seed)
    digit_map = str.maketrans("0123456789", "aeiklmnstü")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_map) for _ in range(n_words)
    )


def generate_near_duplicates(n_copies, n_edits):
    """Generate a 300-word text followed by copies, each with `n_edits` random words replaced."""
    texts = [generate_text(7, 300)]
    for seed in range(n_copies):
        words = texts[0].split()
        for index in random.Random(seed).sample(range(len(words)), n_edits):
            words[index] = f"edit{seed}"
        texts.append(" ".join(words))
    return texts


def make_documents_df(spark, texts, n_partitions=3):
    """Create a documents DataFrame from texts (numbered from 0) or `(doc_id, text)` tuples."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(n_partitions)


def with_conflicting_columns(df, *names):
    """Add literal columns whose values are their own names, to test column name collisions."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def collect_by_id(df, key="doc_id"):
    """Collect rows into a dict keyed by id, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
