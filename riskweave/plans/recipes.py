"""Declarative credit feature definitions: cleaning rules, derived columns, blocks and versions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from riskweave.functions.scalar import (
    difference,
    flag_below,
    ratio,
    row_mean,
    row_std,
    smoothed_ratio,
    weighted_sum,
)
from riskweave.functions.statistics import SUMMARY_STATISTICS
from riskweave.operators.cleaning import CleaningRules
from riskweave.operators.history import SliceSpec
from riskweave.operators.rollup import HistoryBlock, Preparation
from riskweave.sources import schemas
from riskweave.sources.schemas import APPLICANT_ID, CREDIT_ID, ROW_ID

# Credit ratings from external agencies.
EXTERNAL_SOURCES = ("ext_source_1", "ext_source_2", "ext_source_3")
# A month can have several statements, so the row position in the source file breaks ties.
STATEMENT_ORDER = ("months_balance", ROW_ID)

# The source systems' missing-value sentinels, and lower bounds for valid values.
# Identifier columns are exempt because 365243 is also a valid ID.
COMMON_CLEANING = CleaningRules(global_sentinel=365243, identifiers=schemas.IDENTIFIERS)
APPLICATION_CLEANING = replace(
    COMMON_CLEANING,
    sentinels={
        "code_gender": "XNA",
        "name_family_status": "Unknown",
        "organization_type": "XNA",
        "days_employed": 365243,
        "days_last_phone_change": 0,
    },
)
CARD_CLEANING = replace(
    COMMON_CLEANING,
    lower_bounds={"amt_drawings_current": 0, "amt_drawings_atm_current": 0},
)
BUREAU_CLEANING = replace(
    COMMON_CLEANING,
    lower_bounds={
        "days_credit_enddate": -40000,
        "days_enddate_fact": -40000,
        "days_credit_update": -40000,
    },
)
CLEANING_BY_TABLE = dict.fromkeys(schemas.RAW_TABLES, COMMON_CLEANING) | {
    schemas.APPLICATION_TRAIN: APPLICATION_CLEANING,
    schemas.APPLICATION_TEST: APPLICATION_CLEANING,
    schemas.CARD_BALANCES: CARD_CLEANING,
    schemas.BUREAU: BUREAU_CLEANING,
}

# Names and definitions of the derived applicant columns. Stored feature sets depend on both.
BASIC_APPLICANT_COLUMNS = {
    "days_employed_percent": ratio("days_employed", "days_birth"),
    "credit_term": ratio("amt_annuity", "amt_credit"),
    "credit_income_percent": ratio("amt_credit", "amt_income_total"),
    "annuity_income_percent": ratio("amt_annuity", "amt_income_total"),
    "ext_source_mean": row_mean(EXTERNAL_SOURCES),
    "ext_source_std": row_std(EXTERNAL_SOURCES),
    "credit_goods_ratio": ratio("amt_credit", "amt_goods_price"),
}
_NON_CHILDREN = difference("cnt_fam_members", "cnt_children")
EXTENDED_APPLICANT_COLUMNS = {
    "car_to_birth_ratio": ratio("own_car_age", "days_birth"),
    "car_to_employ_ratio": ratio("own_car_age", "days_employed"),
    "children_ratio": ratio("cnt_children", "cnt_fam_members"),
    "credit_to_annuity_ratio": ratio("amt_credit", "amt_annuity"),
    "credit_to_goods_ratio": ratio("amt_credit", "amt_goods_price"),
    "income_per_child": smoothed_ratio("amt_income_total", "cnt_children"),
    "income_per_person": ratio("amt_income_total", "cnt_fam_members"),
    "phone_to_birth_ratio": ratio("days_last_phone_change", "days_birth"),
    "phone_to_employ_ratio": ratio("days_last_phone_change", "days_employed"),
    "external_sources_weighted": weighted_sum(
        {"ext_source_1": 2, "ext_source_2": 3, "ext_source_3": 4}
    ),
    "cnt_non_child": _NON_CHILDREN,
    "child_to_non_child_ratio": ratio("cnt_children", _NON_CHILDREN),
    "income_per_non_child": ratio("amt_income_total", _NON_CHILDREN),
    "credit_per_person": ratio("amt_credit", "cnt_fam_members"),
    "credit_per_child": smoothed_ratio("amt_credit", "cnt_children"),
    "credit_per_non_child": ratio("amt_credit", _NON_CHILDREN),
    # Day offsets are negative, so despite their names these flag long employment and older age.
    "short_employment": flag_below("days_employed", -2000),
    "young_age": flag_below("days_birth", -14000),
}
APPLICANT_COLUMNS = BASIC_APPLICANT_COLUMNS | EXTENDED_APPLICANT_COLUMNS
APPLICANTS = Preparation(APPLICATION_CLEANING, [APPLICANT_COLUMNS])

PAYMENT_SHORTFALL = difference("amt_payment", "amt_instalment")
PAYMENT_SHARE = ratio("amt_payment", "amt_instalment")
DAYS_BEFORE_DUE = difference("days_instalment", "days_entry_payment")
LIMIT_USAGE = ratio("amt_balance", "amt_credit_limit_actual")
BUREAU_RATIOS = {
    "credit_ratio": ratio("amt_credit_sum", "amt_credit_sum_limit"),
    "overdue_ratio": ratio("amt_credit_sum_overdue", "amt_credit_sum_limit"),
}

INSTALLMENT_BLOCK = HistoryBlock(
    table=schemas.INSTALLMENTS,
    key=APPLICANT_ID,
    prefix="install",
    preparation=Preparation(
        COMMON_CLEANING,
        derived=[
            {
                "payment_diff": PAYMENT_SHORTFALL,
                "payment_percent": PAYMENT_SHARE,
                "days_before_due": DAYS_BEFORE_DUE,
            },
            {"late_payment": flag_below("days_before_due", 0)},
        ],
    ),
    count_rows=True,
)

CARD_BLOCK = HistoryBlock(
    table=schemas.CARD_BALANCES,
    key=APPLICANT_ID,
    prefix="credit_card",
    preparation=Preparation(
        CARD_CLEANING,
        derived=[
            {
                "balance_percent": LIMIT_USAGE,
                "payment_min_payment_diff": difference(
                    "amt_payment_total_current", "amt_inst_min_regularity"
                ),
            },
            {
                "overpayment_limit_percent": ratio(
                    "payment_min_payment_diff", "amt_credit_limit_actual"
                ),
                **{
                    f"amt_{kind}_ratio": ratio(
                        f"amt_drawings_{kind}_current", "amt_drawings_current"
                    )
                    for kind in ("atm", "pos", "other")
                },
            },
        ],
    ),
    exclude=[ROW_ID],
    count_rows=True,
    slices=SliceSpec(STATEMENT_ORDER, ["amt_balance", "balance_percent", "sk_dpd"]),
)

BUREAU_BALANCE_BLOCK = HistoryBlock(
    table=schemas.BUREAU_BALANCES,
    key=CREDIT_ID,
    prefix="bureau_balance",
    preparation=Preparation(COMMON_CLEANING),
    statistics=(*SUMMARY_STATISTICS, "nunique"),
)

BUREAU_BLOCK = HistoryBlock(
    table=schemas.BUREAU,
    key=APPLICANT_ID,
    prefix="bureau",
    preparation=Preparation(BUREAU_CLEANING, [BUREAU_RATIOS]),
    detail=BUREAU_BALANCE_BLOCK,
)

CASH_BLOCK = HistoryBlock(
    table=schemas.CASH_BALANCES,
    key=APPLICANT_ID,
    prefix="cash",
    preparation=Preparation(COMMON_CLEANING),
    exclude=[ROW_ID],
    slices=SliceSpec(STATEMENT_ORDER, ["sk_dpd", "sk_dpd_def"]),
)

PREVIOUS_BLOCK = HistoryBlock(
    table=schemas.PREVIOUS_APPLICATIONS,
    key=APPLICANT_ID,
    prefix="prev",
    preparation=Preparation(
        COMMON_CLEANING,
        derived=[
            {
                "downpayment_credit_ratio": ratio("amt_down_payment", "amt_credit"),
                "credit_application_ratio": ratio("amt_annuity", "amt_application"),
            }
        ],
    ),
    count_rows=True,
)

# Block names used in reports for the applicant columns and for each history table.
APPLICATION_BLOCK_NAME = "application"
BLOCK_NAMES = {
    schemas.INSTALLMENTS: "installment",
    schemas.CARD_BALANCES: "card",
    schemas.BUREAU: "bureau",
    schemas.CASH_BALANCES: "cash",
    schemas.PREVIOUS_APPLICATIONS: "previous",
}


@dataclass(frozen=True, eq=False)
class Recipe:
    """A feature matrix specification: applicant preprocessing and history blocks."""

    applicants: Preparation
    blocks: Sequence[HistoryBlock]


def _with_preparation(block: HistoryBlock, **overrides: object) -> HistoryBlock:
    """Return a copy of the block with preparation overrides applied to it and its detail block."""
    detail = block.detail and _with_preparation(block.detail, **overrides)
    return replace(
        block, preparation=replace(block.preparation, **overrides), detail=detail
    )


FULL_RECIPE = Recipe(
    APPLICANTS,
    [INSTALLMENT_BLOCK, CARD_BLOCK, BUREAU_BLOCK, CASH_BLOCK, PREVIOUS_BLOCK],
)
BASELINE_RECIPE = Recipe(
    Preparation(COMMON_CLEANING, [BASIC_APPLICANT_COLUMNS]),
    [
        _with_preparation(replace(b, slices=None), cleaning=COMMON_CLEANING)
        for b in FULL_RECIPE.blocks
    ],
)
UNENCODED_RECIPE = Recipe(
    replace(APPLICANTS, code_text=False),
    [
        _with_preparation(replace(b, slices=None), code_text=False)
        for b in FULL_RECIPE.blocks
    ],
)


@dataclass(frozen=True)
class FeatureVersion:
    """A feature set version, defined as a selection of columns from a recipe's matrix.

    Attributes:
        recipe: The matrix specification. Versions with the same recipe can share one matrix.
        leave_out: A regex matching the names of matrix columns to exclude.
        prune: Whether to drop mostly null columns and the test split's all-null label.
            Remaining string columns are one-hot encoded either way.
    """

    recipe: Recipe
    leave_out: str | None = None
    prune: bool = True

    def includes(self, column: str) -> bool:
        """Return whether a matrix column is included in this version, before pruning."""
        return self.leave_out is None or not re.search(self.leave_out, column)


FEATURE_VERSIONS = {
    "1.0": FeatureVersion(
        BASELINE_RECIPE,
        leave_out=r"^prev_(count$|downpayment_credit_ratio_|credit_application_ratio_)",
        prune=False,
    ),
    "1.1": FeatureVersion(BASELINE_RECIPE, prune=False),
    "1.2": FeatureVersion(FULL_RECIPE, leave_out=r"_over_\d+$"),
    "1.3": FeatureVersion(UNENCODED_RECIPE),
    "1.4": FeatureVersion(FULL_RECIPE),
}
