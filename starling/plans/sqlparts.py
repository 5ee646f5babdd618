"""Pieces of DuckDB SQL shared by the SQL statements that restate each
query's result; the tests run them next to the Spark plans."""

from __future__ import annotations

from starling.schema import NULL_TOKENS, NUMBER_PATTERN, RENAME

# Unicode white space (the same set as Java's (?U)\s), in RE2 syntax.
WHITE_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def nt(expr: str) -> str:
    tokens = ", ".join(_quote(t) for t in NULL_TOKENS)
    return f"(CASE WHEN {expr} IN ({tokens}) THEN NULL ELSE {expr} END)"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def number(expr: str) -> str:
    s = strip(nt(expr))
    return f"(CASE WHEN regexp_matches({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) END)"


def whole(expr: str) -> str:
    return f"CAST({number(expr)} AS INTEGER)"


def label(expr: str) -> str:
    return f"CAST(coalesce(lower({strip(expr)}) = 'yes', false) AS SMALLINT)"


def fits_whole(expr: str) -> str:
    """NULL for null values, else whether the text is a whole number in int range."""
    d = number(expr)
    s = strip(nt(expr))
    return (f"(CASE WHEN {s} IS NULL THEN NULL ELSE coalesce({d} = floor({d}) "
            f"AND {d} BETWEEN -2147483648 AND 2147483647, false) END)")


def fits_number(expr: str) -> str:
    s = strip(nt(expr))
    return f"(CASE WHEN {s} IS NULL THEN NULL ELSE regexp_matches({s}, '{NUMBER_PATTERN}') END)"


_TEXT = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
]


def clean_cte(source: str = "subscriber_extract") -> str:
    """CTEs ``typed`` and ``clean``: the cleaned extract, plus ``pos``, the
    row's position in file order."""
    cols = [f"{nt('customerID')} AS customer_id"]
    cols += [f"{nt(c)} AS {RENAME[c]}" for c in _TEXT]
    cols += [
        f"{whole('SeniorCitizen')} AS senior_citizen",
        f"{whole('tenure')} AS tenure",
        f"{number('MonthlyCharges')} AS monthly_charges",
        f"{number('TotalCharges')} AS total_read",
        "TotalCharges AS raw_total",
        f"{label('Churn')} AS churn",
        "src_file", "src_line",
        "row_number() OVER (ORDER BY src_file, src_line) AS pos",
    ]
    typed = f"typed AS (SELECT {', '.join(cols)} FROM {source})"
    clean = ("clean AS (SELECT *, coalesce(CASE WHEN tenure = 0 THEN 0.0 ELSE total_read END, "
             "monthly_charges * tenure) AS total_charges FROM typed)")
    return f"{typed}, {clean}"


CLEAN_SELECT = (
    "customer_id, gender, senior_citizen, partner, dependents, tenure, phone_service, "
    "multiple_lines, internet_service, online_security, online_backup, device_protection, "
    "tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method, "
    "monthly_charges, total_charges, churn, src_file, src_line")

SERVICE_COLS = ("phone_service, multiple_lines, online_security, online_backup, "
                "device_protection, tech_support, streaming_tv, streaming_movies")


def star_ctes(source: str = "subscriber_extract") -> str:
    """CTEs for the warehouse built from the extract: ``clean``, the four keyed
    dimensions ``d_contract``, ``d_payment``, ``d_internet``, ``d_bundle``,
    ``d_customer``, ``fact`` and ``features`` (the star joined back)."""
    def dim(name: str, sk: str, keys: str) -> str:
        not_null = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
        return (f"{name} AS (SELECT CAST(row_number() OVER (ORDER BY min(pos)) AS BIGINT) AS {sk}, {keys} "
                f"FROM clean WHERE {not_null} GROUP BY {keys})")
    parts = [
        clean_cte(source),
        dim("d_contract", "contract_sk", "contract, paperless_billing"),
        dim("d_payment", "payment_method_sk", "payment_method"),
        dim("d_internet", "internet_service_sk", "internet_service"),
        dim("d_bundle", "service_bundle_sk", SERVICE_COLS),
        ("d_customer AS (SELECT customer_id, arg_min(gender, pos) AS gender, "
         "arg_min(senior_citizen, pos) AS senior_citizen, arg_min(partner, pos) AS partner, "
         "arg_min(dependents, pos) AS dependents FROM clean GROUP BY customer_id)"),
        ("fact AS (SELECT c.customer_id, dc.contract_sk, dp.payment_method_sk, di.internet_service_sk, "
         "db.service_bundle_sk, c.tenure, c.monthly_charges, c.total_charges, c.churn, c.src_file, c.src_line "
         "FROM clean c "
         "LEFT JOIN d_contract dc ON dc.contract = c.contract AND dc.paperless_billing = c.paperless_billing "
         "LEFT JOIN d_payment dp ON dp.payment_method = c.payment_method "
         "LEFT JOIN d_internet di ON di.internet_service = c.internet_service "
         "LEFT JOIN d_bundle db ON " + " AND ".join(
             f"db.{k.strip()} = c.{k.strip()}" for k in SERVICE_COLS.split(",")) + ")"),
        ("features AS (SELECT f.customer_id, CAST(f.churn AS INTEGER) AS churn, f.tenure, f.monthly_charges, "
         "f.total_charges, cu.gender, cu.senior_citizen, cu.partner, cu.dependents, dc.contract, "
         "dc.paperless_billing, dp.payment_method, di.internet_service, " + ", ".join(
             f"db.{k.strip()}" for k in SERVICE_COLS.split(",")) + " "
         "FROM fact f JOIN d_customer cu ON cu.customer_id = f.customer_id "
         "JOIN d_contract dc ON dc.contract_sk = f.contract_sk "
         "JOIN d_payment dp ON dp.payment_method_sk = f.payment_method_sk "
         "JOIN d_internet di ON di.internet_service_sk = f.internet_service_sk "
         "JOIN d_bundle db ON db.service_bundle_sk = f.service_bundle_sk)"),
    ]
    return ", ".join(parts)
