"""Reference SQL (DuckDB dialect) for the audit of the stored tables."""

_TABLES = {"stations": "station_dim", "routes": "route_dim", "journeys": "journey_hist", "offers": "offer_hist"}

# table -> (unique keys, not-null columns, row id columns, references (column, table, column))
_RULES = [
    ("stations", [["id"], ["name"]], ["id", "name"], ["id", "name"], []),
    ("routes", [["id"], ["origin", "destination"]], ["id", "origin", "destination"], ["id"],
     [("origin", "stations", "id"), ("destination", "stations", "id")]),
    ("journeys", [["id"], ["route", "departure", "arrival"]], ["id", "route", "departure", "arrival"], ["id"],
     [("route", "routes", "id")]),
    ("offers", [["id"], ["journey", "date"]], ["id", "journey", "date"], ["id"], [("journey", "journeys", "id")]),
]


def _text(cols):
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in cols) + ")"


def _audit_sql() -> str:
    parts = []
    for table, uniques, not_null, row_id, refs in _RULES:
        src = _TABLES[table]
        for key in uniques:
            rule = f"unique({', '.join(key)})"
            present = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(
                f"SELECT '{table}' AS table_name, '{rule}' AS rule, {_text(key)} AS key_value, count(*) AS n_rows "
                f"FROM {src} WHERE {present} GROUP BY {', '.join(key)} HAVING count(*) > 1"
            )
        for c in not_null:
            parts.append(
                f"SELECT '{table}', 'not_null({c})', {_text(row_id)}, count(*) FROM {src} WHERE {c} IS NULL GROUP BY ALL"
            )
        for c, target, tcol in refs:
            parts.append(
                f"SELECT '{table}', 'references({c} -> {target}.{tcol})', CAST({c} AS VARCHAR), count(*) FROM {src} "
                f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {tcol} FROM {_TABLES[target]} WHERE {tcol} IS NOT NULL) "
                f"GROUP BY {c}"
            )
    return "\nUNION ALL\n".join(parts)


STORED_HISTORY_AUDIT_SQL = _audit_sql()

REFERENCE_SQL = {
    "stored_history_audit": STORED_HISTORY_AUDIT_SQL,
    "check_constraints": STORED_HISTORY_AUDIT_SQL,
}
