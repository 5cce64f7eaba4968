"""Names and declared schemas of the lender's tables, used to read untyped inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

APPLICANT_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
CREDIT_ID = "sk_id_bureau"
ROW_ID = "row_id"
IDENTIFIERS = (APPLICANT_ID, LOAN_ID, CREDIT_ID, ROW_ID)
TARGET = "target"
VERSION = "feature_version"
MODEL = "model_name"

APPLICATION_TRAIN = "application_train"
APPLICATION_TEST = "application_test"
INSTALLMENTS = "installments_payments"
CARD_BALANCES = "credit_card_balance"
BUREAU = "bureau"
BUREAU_BALANCES = "bureau_balance"
CASH_BALANCES = "pos_cash_balance"
PREVIOUS_APPLICATIONS = "previous_application"
BUREAU_LINES = "bureau_csv_lines"
TRAIN_SCORES = "base_scores_train"
TEST_SCORES = "base_scores_test"
COLUMN_DICTIONARY = "column_dictionary"

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()


def _build_schema(*groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


def _numbered_column_names(template: str, count: int) -> str:
    return " ".join(template.format(n=number) for number in range(1, count + 1))


_APPLICATION_FIELDS = (
    (
        _STRING,
        """code_gender name_family_status organization_type contract_kind owns_car owns_dwelling
        came_with income_kind education housing_kind occupation apply_weekday building_fund
        building_kind wall_material building_unsafe""",
    ),
    (_DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price"),
    (_INT, "cnt_children"),
    (_DOUBLE, "cnt_fam_members"),
    (
        _INT,
        "days_birth days_employed days_last_phone_change days_registered days_id_issued",
    ),
    (_DOUBLE, "own_car_age ext_source_1 ext_source_2 ext_source_3"),
    (_INT, "apply_hour"),
    (_DOUBLE, "area_density"),
    (_INT, "area_rating town_rating"),
    (
        _DOUBLE,
        "amt_guarantor_income paper_form_pages online_form_seconds device_age_months",
    ),
    (_INT, _numbered_column_names("flag_contact_{n}", 6)),
    (_INT, _numbered_column_names("flag_address_{n}", 6)),
    (_INT, _numbered_column_names("flag_document_{n}", 20)),
    (_DOUBLE, _numbered_column_names("cnt_circle_{n}", 4)),
    (_DOUBLE, _numbered_column_names("cnt_enquiries_{n}", 6)),
    (
        _DOUBLE,
        _numbered_column_names(
            "building_{n}_avg building_{n}_mode building_{n}_median", 13
        ),
    ),
)

RAW_SCHEMAS = {
    APPLICATION_TRAIN: _build_schema(
        (_BIGINT, APPLICANT_ID), (_INT, TARGET), *_APPLICATION_FIELDS
    ),
    APPLICATION_TEST: _build_schema((_BIGINT, APPLICANT_ID), *_APPLICATION_FIELDS),
    INSTALLMENTS: _build_schema(
        (_BIGINT, "sk_id_curr sk_id_prev"),
        (
            _INT,
            "num_instalment_version num_instalment_number days_instalment days_entry_payment",
        ),
        (_DOUBLE, "amt_instalment amt_payment"),
    ),
    CARD_BALANCES: _build_schema(
        (_BIGINT, "row_id sk_id_curr sk_id_prev"),
        (_INT, "months_balance"),
        (
            _DOUBLE,
            """amt_balance amt_credit_limit_actual amt_drawings_current amt_drawings_atm_current
            amt_drawings_pos_current amt_drawings_other_current amt_inst_min_regularity
            amt_payment_current amt_payment_total_current amt_principal_due amt_interest_due
            amt_fees_due""",
        ),
        (
            _INT,
            """cnt_drawings cnt_drawings_atm cnt_drawings_pos cnt_drawings_other
            cnt_instalments_paid sk_dpd sk_dpd_def""",
        ),
        (_STRING, "contract_status"),
    ),
    BUREAU: _build_schema(
        (_BIGINT, "sk_id_bureau sk_id_curr"),
        (_STRING, "credit_status credit_currency credit_kind"),
        (
            _INT,
            """days_credit days_credit_enddate days_enddate_fact days_credit_update days_overdue
            cnt_prolonged""",
        ),
        (
            _DOUBLE,
            """amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit amt_credit_sum_overdue
            amt_max_overdue amt_annuity""",
        ),
    ),
    BUREAU_BALANCES: _build_schema(
        (_BIGINT, "sk_id_bureau"), (_INT, "months_balance"), (_STRING, "balance_status")
    ),
    CASH_BALANCES: _build_schema(
        (_BIGINT, "row_id sk_id_curr sk_id_prev"),
        (_INT, "months_balance cnt_instalment cnt_instalment_left sk_dpd sk_dpd_def"),
        (_STRING, "contract_status"),
    ),
    PREVIOUS_APPLICATIONS: _build_schema(
        (_BIGINT, "sk_id_prev sk_id_curr"),
        (
            _DOUBLE,
            """amt_application amt_credit amt_annuity amt_down_payment amt_goods_price
            rate_down_payment rate_interest_base rate_interest_special""",
        ),
        (
            _INT,
            """cnt_payment apply_hour seller_area flag_last_of_day flag_insured days_decision
            days_first_drawing days_first_due days_last_due_planned days_last_due
            days_termination""",
        ),
        (
            _STRING,
            """contract_kind contract_status apply_weekday last_for_contract loan_purpose
            payment_method reject_reason came_with client_kind goods_category portfolio sale_kind
            channel seller_industry yield_group product_name""",
        ),
    ),
}
RAW_TABLES = tuple(RAW_SCHEMAS)

SCHEMAS = RAW_SCHEMAS | {
    BUREAU_LINES: _build_schema((_BIGINT, "line_id"), (_STRING, "file_name line_text")),
    TRAIN_SCORES: _build_schema(
        (_BIGINT, APPLICANT_ID),
        (_STRING, "feature_version model_name"),
        (_INT, TARGET),
        (_DOUBLE, "score"),
    ),
    TEST_SCORES: _build_schema(
        (_BIGINT, APPLICANT_ID),
        (_STRING, "feature_version model_name"),
        (_DOUBLE, "score"),
    ),
    COLUMN_DICTIONARY: _build_schema((_STRING, "column_name table_name description")),
}
