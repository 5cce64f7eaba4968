"""Build the feature matrix from the raw tables and write versioned feature sets."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from riskweave.concurrency import map_concurrently
from riskweave.operators.columns import FLOAT, INTEGER, TEXT, type_kind, project_columns
from riskweave.operators.encoding import Indicator, fit_one_hot_codes
from riskweave.operators.missing import MAX_MISSING_SHARE
from riskweave.operators.packed import PackedTable
from riskweave.operators.rollup import Preparation, aggregate_block_parts
from riskweave.operators.rows import SPLIT, split_train_test, union_train_test
from riskweave.plans.recipes import (
    APPLICANTS,
    APPLICATION_BLOCK_NAME,
    BLOCK_NAMES,
    FEATURE_VERSIONS,
    FULL_RECIPE,
    Recipe,
)
from riskweave.sources.feature_sets import (
    NON_FEATURE_COLUMNS,
    FeatureSet,
    build_versioned_name,
    write_feature_set,
)
from riskweave.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TEST,
    APPLICATION_TRAIN,
    RAW_TABLES,
    TARGET,
)
from riskweave.sources.tables import read_tables
from riskweave.storage import join_path, write_json

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BlockReport:
    """One source's dropped and kept columns, with kept columns counted by type in the matrix."""

    name: str
    dropped: Sequence[str]
    kept: Sequence[str]
    n_integer: int
    n_float: int
    n_text: int


@dataclass(frozen=True)
class BuildReport:
    """Feature set metadata, stored alongside the data as `<version>-features.json`."""

    version: str
    n_rows: int
    n_columns: int
    dropped_columns: Sequence[str]
    indicators: Sequence[Indicator]
    blocks: Sequence[BlockReport]

    @property
    def indicator_titles(self) -> dict[str, str]:
        """Mapping from each indicator's file header to its source column and original category."""
        return {indicator.name: indicator.title for indicator in self.indicators}

    @property
    def block_names(self) -> dict[str, str]:
        """Mapping from each feature set column to the name of its source block."""
        names = {column: block.name for block in self.blocks for column in block.kept}
        return names | {
            indicator.name: names[indicator.column] for indicator in self.indicators
        }


def application_features(
    train: DataFrame, test: DataFrame, preparation: Preparation = APPLICANTS
) -> DataFrame:
    """Union the train and test applicants, clean and encode them together, and derive columns."""
    return preparation.apply(union_train_test(train, test), [APPLICANT_ID])


def feature_matrix(
    tables: Mapping[str, DataFrame],
    recipe: Recipe = FULL_RECIPE,
    column_filter: Callable[[str], bool] | None = None,
) -> PackedTable:
    """Return one row per application, with history aggregates joined to the applicant columns.

    Each history is aggregated before it is joined, so every join is one-to-one, free of skew and
    on the key that both sides are already partitioned by. Columns rejected by `column_filter` are
    not computed. `unpack()` converts the result to a regular wide table.
    """
    train = tables[APPLICATION_TRAIN]
    test = tables[APPLICATION_TEST]

    def pack(plan_parts: Callable[[], list[DataFrame]]) -> list[PackedTable]:
        parts = (
            project_columns(df, list(filter(column_filter, df.columns)))
            for df in plan_parts()
        )
        return [
            PackedTable.of(df, [APPLICANT_ID, SPLIT])
            for df in parts
            if len(df.columns) > 1
        ]

    # Planning a table triggers a Spark job to collect its categories, so plan them concurrently.
    planners = [
        lambda: [application_features(train, test, recipe.applicants)],
        *(partial(aggregate_block_parts, block, tables) for block in recipe.blocks),
    ]
    packed_parts = map_concurrently(train.sparkSession, pack, planners)
    applicants, *histories = chain.from_iterable(packed_parts)
    blocks = {APPLICATION_BLOCK_NAME: applicants.columns}
    for block, parts in zip(recipe.blocks, packed_parts[1:], strict=True):
        columns = [field.name for part in parts for field in part.packed]
        blocks[BLOCK_NAMES.get(block.table, block.prefix)] = columns
    return replace(applicants.attach(histories, APPLICANT_ID), blocks=blocks)


def compute_feature_sets(
    tables: Mapping[str, DataFrame], versions: Sequence[str]
) -> dict[str, tuple[FeatureSet, BuildReport]]:
    """Compute each version's feature set and report, building one matrix per distinct recipe."""
    unknown = set(versions).difference(FEATURE_VERSIONS)
    if unknown:
        raise ValueError(
            f"unknown versions {sorted(unknown)}; choose from {[*FEATURE_VERSIONS]}"
        )
    versions_by_recipe: dict[Recipe, list[str]] = {}
    for version in versions:
        versions_by_recipe.setdefault(FEATURE_VERSIONS[version].recipe, []).append(
            version
        )
    spark = tables[APPLICATION_TRAIN].sparkSession
    results = map_concurrently(
        spark, partial(_compute_family, tables), versions_by_recipe.values()
    )
    return {version: result for group in results for version, result in group.items()}


def build_feature_sets(
    spark: SparkSession, input_folder: str, output_folder: str, versions: Sequence[str]
) -> dict[str, BuildReport]:
    """Compute feature sets from the raw tables and write them, overwriting only those versions."""
    feature_sets = compute_feature_sets(
        read_tables(spark, input_folder, RAW_TABLES), versions
    )

    def write_version(version: str) -> BuildReport:
        feature_set, report = feature_sets[version]
        write_feature_set(feature_set, output_folder, version)
        report_path = join_path(
            output_folder, build_versioned_name(version, "features.json")
        )
        write_json(spark, report_path, asdict(report))
        return report

    return {
        report.version: report
        for report in map_concurrently(spark, write_version, feature_sets)
    }


def build_features(
    spark: SparkSession, input_folder: str, output_folder: str, version: str
) -> BuildReport:
    """Compute and write one feature set."""
    return build_feature_sets(spark, input_folder, output_folder, [version])[version]


def _compute_family(
    tables: Mapping[str, DataFrame], versions: Sequence[str]
) -> dict[str, tuple[FeatureSet, BuildReport]]:
    """Compute feature sets from a single matrix for versions that share a recipe."""
    specs = [FEATURE_VERSIONS[version] for version in versions]
    matrix = feature_matrix(
        tables,
        specs[0].recipe,
        lambda column: any(spec.includes(column) for spec in specs),
    ).stored()
    needs_pruning = any(spec.prune for spec in specs)
    n_rows, null_counts = (
        matrix.null_counts() if needs_pruning else (matrix.rows.count(), {})
    )
    sparse_columns = {
        column
        for column, count in null_counts.items()
        if column not in NON_FEATURE_COLUMNS
        and count / max(n_rows, 1) > MAX_MISSING_SHARE
    }
    return {
        version: _select_version(matrix, version, n_rows, sparse_columns)
        for version in versions
    }


def _select_version(
    matrix: PackedTable, version: str, n_rows: int, sparse_columns: set[str]
) -> tuple[FeatureSet, BuildReport]:
    spec = FEATURE_VERSIONS[version]
    included = list(filter(spec.includes, matrix.columns))
    dropped = sorted(sparse_columns.intersection(included)) if spec.prune else []
    df = matrix.unpack([column for column in included if column not in dropped])
    column_types = {field.name: type_kind(field.dataType) for field in df.schema}
    blocks = []
    for name, columns in matrix.blocks.items():
        selected = [column for column in columns if column in column_types]
        counts = Counter(column_types[column] for column in selected)
        pruned = sorted(set(columns).intersection(dropped))
        blocks.append(
            BlockReport(
                name, pruned, selected, counts[INTEGER], counts[FLOAT], counts[TEXT]
            )
        )

    encoder = fit_one_hot_codes(df)
    df = encoder.apply(df)
    report = BuildReport(
        version, n_rows, len(df.columns), dropped, encoder.indicators, blocks
    )
    log.info(
        "Feature set %s has %d rows and %d columns", version, n_rows, report.n_columns
    )
    log.info(
        "Feature set %s drops %d sparse columns: %s", version, len(dropped), dropped
    )
    return FeatureSet(*split_train_test(df, TARGET if spec.prune else None)), report
