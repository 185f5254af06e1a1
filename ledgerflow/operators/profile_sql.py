"""Reference SQL (DuckDB dialect) for a column profile of a stored table."""

from __future__ import annotations

PAYMENTS_NUMERIC = ("payment_id", "amount", "overdraft", "overdue", "write_off_principal",
                    "interest", "overdue_interest", "write_off_interest", "fees", "write_off_fee")
PAYMENTS_TEXT = ("account", "merchant")
PAYMENTS_OTHER = {"day": "date", "posting_date": "date", "is_successful": "boolean"}
PAYMENTS_TYPES = {"payment_id": "bigint", "account": "string", "merchant": "string",
                  **{c: "decimal(18,2)" for c in PAYMENTS_NUMERIC if c != "payment_id"},
                  **PAYMENTS_OTHER}


def profile_sql(table: str, numeric, text, other_types: dict[str, str], types: dict[str, str]) -> str:
    parts = []
    for c in numeric:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column, '{types[c]}' AS type, COUNT({c}) AS non_null, AVG({v}) AS mean, "
            f"stddev_samp({v}) AS std, MIN({v}) AS min, quantile_cont({v}, 0.25) AS q1, "
            f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3, MAX({v}) AS max, "
            f"NULL::BIGINT AS distinct, NULL::VARCHAR AS mode, NULL::BIGINT AS mode_count FROM {table}")
    for c in text:
        parts.append(
            f"SELECT '{c}', '{types[c]}', (SELECT COUNT({c}) FROM {table}), NULL, NULL, NULL, NULL, NULL, "
            f"NULL, NULL, (SELECT COUNT(DISTINCT {c}) FROM {table}), m.value, m.n FROM "
            f"(SELECT {c} AS value, COUNT(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY 1 "
            f"ORDER BY n DESC, value ASC LIMIT 1) m")
    for c, t in other_types.items():
        parts.append(
            f"SELECT '{c}', '{t}', COUNT({c}), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL "
            f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_PAYMENTS_SQL = profile_sql("payments", PAYMENTS_NUMERIC, PAYMENTS_TEXT, PAYMENTS_OTHER,
                                   PAYMENTS_TYPES)
