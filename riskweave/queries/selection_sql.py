"""DuckDB SQL for sorting and filtering history tables."""

SORTED_STATEMENTS = """
    SELECT row_id,
        row_number() OVER (ORDER BY sk_id_curr, months_balance NULLS LAST, row_id) AS place,
        sk_id_curr, months_balance, sk_dpd
    FROM pos_cash_balance"""

FIRST_STATEMENTS = """
    SELECT *, row_number() OVER (ORDER BY row_id)::INT AS place
    FROM pos_cash_balance QUALIFY place <= 1000"""

DECLINED_APPLICANT_PAYMENTS = """
    SELECT * FROM installments_payments
    WHERE sk_id_curr IN (
        SELECT sk_id_curr FROM previous_application WHERE contract_status = 'Declined')"""
