"""Building blocks for the DuckDB SQL that states each rule independently, for the tests.

It is written in DuckDB's dialect and reads the input tables as views named
``premium_feed``, ``premium_staging`` and ``feed_batches``. It restates each
rule independently of the Spark code: missing-value tokens, Unicode trimming,
title case by letter runs, strict parsing and exact half-up rounding.
"""

from __future__ import annotations

from paymart.schema import NA_TOKENS

NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

# Unicode White_Space: ASCII space and controls, vertical tab, NEL and the Z categories.
_EDGE_SPACE = r"'^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$'"


def na(col: str) -> str:
    """NULL when the text is empty or a missing-value token."""
    return f"(CASE WHEN {col} IN ({NA_LIST}) THEN NULL ELSE {col} END)"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_EDGE_SPACE}, '', 'g')"


def title_runs(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda r: upper(r[1]) || lower(r[2:])), '')"
    )


def normalize(col: str) -> str:
    return title_runs(strip(na(col)))


def parse_id(col: str) -> str:
    t = strip(na(col))
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def parse_date(col: str) -> str:
    t = na(col)
    layout = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{9})?"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{layout}') "
        f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def parse_premium(col: str) -> str:
    t = strip(na(col))
    layout = r"\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-[0.]+([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({t}, '{layout}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


def half_up(numerator: str, denominator: str, scale: int) -> str:
    """numerator / denominator rounded half away from zero, both exact integers, as DOUBLE."""
    x = f"(CAST({numerator} AS HUGEINT) * {10 ** scale})"
    d = f"CAST({denominator} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({x}) * sign({d}) * "
        f"((2 * abs({x}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {10.0 ** scale} END)"
    )


def cents(amount: str) -> str:
    return f"CAST({amount} * 100 AS HUGEINT)"


def average(total: str, count: str, scale: int = 1) -> str:
    return half_up(cents(total), f"({count}) * 100", scale)


def count_share(part: str, whole: str, scale: int = 1) -> str:
    return half_up(f"({part}) * 100", whole, scale)


def amount_share(part: str, whole: str, scale: int = 1) -> str:
    return half_up(f"{cents(part)} * 100", cents(whole), scale)


def rounded(amount: str, scale: int = 1) -> str:
    return f"CAST(round({amount}, {scale}) AS DOUBLE)"


STAR_CTES = """
dim_customer AS (SELECT DISTINCT customer_id, province FROM premium_staging),
dim_policy AS (
    SELECT DISTINCT policy_id, customer_id, product_type, policy_status, payment_frequency
    FROM premium_staging),
dim_date AS (
    SELECT date_key, year(date_key) AS year, month(date_key) AS month,
           quarter(date_key) AS quarter, day(date_key) AS day
    FROM (SELECT DISTINCT CAST(transaction_date AS DATE) AS date_key FROM premium_staging)),
fact AS (
    SELECT transaction_id, customer_id, policy_id, CAST(transaction_date AS DATE) AS date_key,
           premium_amount, payment_status
    FROM premium_staging),
mart AS (
    SELECT f.transaction_id, c.customer_id, c.province, p.policy_id, p.product_type,
           p.policy_status, p.payment_frequency, d.date_key AS transaction_date,
           CAST(d.year AS BIGINT) AS year, CAST(d.month AS BIGINT) AS month,
           CAST(d.quarter AS BIGINT) AS quarter, f.premium_amount, f.payment_status,
           CASE WHEN f.payment_status = 'Overdue' AND p.policy_status = 'Lapsed' THEN 'HIGH'
                WHEN f.payment_status IN ('Overdue', 'Pending') THEN 'MEDIUM'
                ELSE 'LOW' END AS payment_priority
    FROM fact f
    LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
    LEFT JOIN dim_policy p ON f.policy_id = p.policy_id
    LEFT JOIN dim_date d ON f.date_key = d.date_key)
"""


def with_star(body: str) -> str:
    """``body`` preceded by the star schema and mart over premium_staging.

    A body starting with a comma continues the list of common table expressions.
    """
    separator = "" if body.lstrip().startswith(",") else "\n"
    return f"WITH {STAR_CTES}{separator}{body}"
