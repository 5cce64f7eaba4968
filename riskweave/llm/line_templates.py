"""Boilerplate line removal by template mining, including lines with varying names, dates or numbers.

Lines are parsed like log messages, using a fixed-depth parse tree. The first level branches on
token count and the following levels on the leading tokens, with any token containing a digit masked
as a wildcard. Within a leaf, a line's core is its tokens with the highest positional document
frequency, as many as are needed to meet the similarity threshold. The remaining tokens are variable
fields, regardless of frequency. Masking a line's variable fields yields its template, and templates
shared by many documents are boilerplate.

The tree is built from counts, so it is independent of line order. Everything runs in Spark SQL.
Counts are partially aggregated before each shuffle, and joins read materialized tables, which lets
adaptive query execution split partitions skewed by very frequent lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.corpus import (
    DOCUMENT_KEY,
    attach,
    select_keyed_documents,
    restore_columns,
    stash_columns,
    sanitize_text,
)
from riskweave.operators.columns import union_all
from riskweave.operators.joins import join_lookup
from riskweave.storage import Materializer, checkpoint_columnar, scratch_tables

WILDCARD = "<*>"

_FORM_COLUMNS = ("leaf", "form", "line", "support", "needed")


def find_template_lines(
    docs: DataFrame,
    min_documents: int = 10,
    depth: int = 2,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Find lines whose template occurs in at least `min_documents` documents.

    Text is split into lines on line feeds and tokenized on ASCII whitespace. Blank lines have no
    template. Rows with the same id count as one document, regardless of how often a line repeats.

    Args:
        depth: Number of leading tokens the parse tree branches on.
        min_similarity: Minimum fraction of a line's digit-free tokens that must be constant. Lines
            below this threshold have no template, nor do lines containing only numbers.

    Returns:
        `DOCUMENT_KEY`, zero-based `line_number`, `template` and its `n_documents`. If several
        templates match, the one with the most documents is used, breaking ties by fewest wildcards.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        lines = materialize(_parse_lines(docs, depth))
        candidate_lines = materialize(
            join_lookup(
                lines,
                _filter_by_document_frequency(lines, ["leaf"], min_documents),
                ["leaf"],
                "left_semi",
            )
            .withColumn("line", _mask_digit_tokens(F.col("line")))
            .withColumn("form", F.unhex(F.md5("line")))
        )
        templates = materialize(
            _generate_candidate_templates(
                candidate_lines, min_documents, min_similarity, materialize
            )
        )
        occurrences = candidate_lines.select("doc_id", "form").join(templates, "form")
        frequent_templates = materialize(
            _filter_by_document_frequency(occurrences, ["template_key"], min_documents)
        )
        best = F.max(F.struct("n_documents", F.size("constant"), "template")).alias(
            "best"
        )
        best_templates = materialize(
            templates.join(frequent_templates, "template_key").groupBy("form").agg(best)
        )
        matched_lines = candidate_lines.join(best_templates, "form")
        return checkpoint_columnar(
            matched_lines.select(
                *DOCUMENT_KEY, "line_number", "best.n_documents", "best.template"
            )
        )


def drop_template_lines(docs: DataFrame, template_lines: DataFrame) -> DataFrame:
    """Remove every occurrence of the lines found by `find_template_lines`, including the first.

    Remaining lines keep their original order and content. Null, empty and boilerplate-only texts
    produce an empty string. See `corpus` for other edge cases.

    Returns:
        The documents with `kept_text` and `dropped_lines`, the line numbers that were removed.
    """
    line_numbers = F.sort_array(F.collect_set("line_number")).alias("dropped_lines")
    annotated_docs = stash_columns(
        attach(docs, template_lines.groupBy(*DOCUMENT_KEY).agg(line_numbers)),
        lines=F.split(sanitize_text(), "\n"),
        dropped=F.coalesce("dropped_lines", F.array().cast("array<int>")),
    )
    kept_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    return restore_columns(
        annotated_docs,
        kept_text=F.array_join(kept_lines, "\n"),
        dropped_lines=F.col("dropped"),
    )


def _mask_digit_tokens(text: Column) -> Column:
    """Replace each token that contains a digit with a wildcard."""
    return F.regexp_replace(text, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return each non-blank line with normalized whitespace and the key of its parse tree leaf."""
    tokens = F.regexp_extract_all("line", F.lit(r"\S+"), F.lit(0))
    masked_prefix = _mask_digit_tokens(F.array_join(F.slice("tokens", 1, depth), " "))
    return (
        select_keyed_documents(docs)
        .select(
            *DOCUMENT_KEY,
            F.posexplode(F.split("text", "\n")).alias("line_number", "line"),
        )
        # The explode blocks pushdown of the filter below, which would tokenize the line twice.
        .select(
            *DOCUMENT_KEY, "line_number", F.explode(F.array(tokens)).alias("tokens")
        )
        .filter("size(tokens) > 0")
        .select(
            *DOCUMENT_KEY,
            "line_number",
            F.xxhash64(F.size("tokens"), masked_prefix).alias("leaf"),
            F.array_join("tokens", " ").alias("line"),
        )
    )


def _filter_by_document_frequency(
    df: DataFrame, keys: list[str], min_documents: int
) -> DataFrame:
    doc_counts = df.groupBy(*keys).agg(F.count_distinct("doc_id").alias("n_documents"))
    return doc_counts.filter(F.col("n_documents") >= min_documents)


def _generate_candidate_templates(
    lines: DataFrame,
    min_documents: int,
    min_similarity: float,
    materialize: Materializer,
) -> DataFrame:
    """Generate candidate templates for each distinct line (`form`) similar enough to its leaf.

    Each form yields three candidate sets of constant tokens: all its shared tokens, its core within
    the leaf, and its core within the cluster of forms with the same rarest core token. Clustering
    stops a frequent template's field values from outranking a rare template's constants. Forms
    whose candidates lack support fall back to the constant positions of their leaf's templates.
    """
    n_words = F.size(F.array_remove(F.split("line", " "), WILDCARD))
    forms = materialize(
        lines.groupBy("leaf", "form", "line")
        .agg(F.count_distinct("doc_id").alias("support"))
        .withColumn(
            "needed", F.greatest(F.ceil(min_similarity * n_words), F.lit(1)).cast("int")
        )
    )
    leaf_cores = _with_core_tokens(forms, "leaf", min_documents, materialize)
    cluster_cores = _with_core_tokens(leaf_cores, "rarest", min_documents, materialize)
    candidate_sources = [
        (leaf_cores, "shared"),
        (leaf_cores, "core"),
        (cluster_cores, "core"),
    ]
    candidates = union_all(
        [
            df.select(*_FORM_COLUMNS, df[column].alias("constant"))
            for df, column in candidate_sources
        ]
    )
    templates = materialize(_build_templates(candidates.distinct()))
    template_support = templates.groupBy("leaf", "constant", "template_key").agg(
        F.sum("support").alias("n")
    )
    frequent_templates = materialize(
        template_support.filter(F.col("n") >= min_documents)
    )
    matched_forms = materialize(
        templates.join(frequent_templates, "template_key", "left_semi")
    )
    fallback_forms = (
        leaf_cores.join(matched_forms, "form", "left_anti")
        .join(frequent_templates.select("leaf", "constant").distinct(), "leaf")
        .filter("size(constant) >= needed AND size(array_except(constant, shared)) = 0")
    )
    return matched_forms.unionByName(_build_templates(fallback_forms))


def _with_core_tokens(
    forms: DataFrame, cluster_key: str, min_documents: int, materialize: Materializer
) -> DataFrame:
    """Add each form's `shared` and `core` token positions and a hash of its `rarest` core token.

    A token's support is the total document count of the cluster's forms that contain it at that
    position. It is shared if its support reaches `min_documents`. The core is the top `needed`
    tokens by support, including ties. Forms with fewer than `needed` shared tokens are dropped.
    """
    tokens = F.posexplode_outer(F.split("line", " ")).alias("at", "token")
    fields = (
        forms.select(cluster_key, "form", "support", tokens)
        .filter(F.col("token") != WILDCARD)
        .select(
            "form",
            "support",
            "at",
            F.xxhash64(cluster_key, "at", "token").alias("field"),
        )
    )
    support = fields.groupBy("field").agg(F.sum("support").alias("n"))
    ranked_tokens = (
        fields.join(materialize(support.filter(F.col("n") >= min_documents)), "field")
        .groupBy("form")
        .agg(
            F.sort_array(F.collect_list(F.struct("n", "at")), asc=False).alias("ranked")
        )
    )
    return materialize(
        forms.join(ranked_tokens, "form")
        .filter("size(ranked) >= needed")
        .withColumn(
            "top", F.expr("filter(ranked, token -> token.n >= ranked[needed - 1].n).at")
        )
        .selectExpr(
            *_FORM_COLUMNS,
            "sort_array(ranked.at) AS shared",
            "sort_array(top) AS core",
            "xxhash64(leaf, element_at(top, -1), split(line, ' ')[element_at(top, -1)]) AS rarest",
        )
    )


def _build_templates(forms: DataFrame) -> DataFrame:
    """Build each form's template by masking every position not in `constant` with a wildcard."""
    # Emit each constant token with its preceding wildcards, then append the trailing wildcards.
    template = f"""
        array_join(transform(constant, (at, i) ->
            repeat('{WILDCARD} ', at - coalesce(get(constant, i - 1), -1) - 1) || tokens[at]), ' ')
        || repeat(' {WILDCARD}', size(tokens) - array_max(constant) - 1)"""
    return (
        forms.withColumn("tokens", F.split("line", " "))
        .selectExpr("leaf", "form", "support", "constant", f"{template} AS template")
        .withColumn("template_key", F.unhex(F.md5("template")))
    )
