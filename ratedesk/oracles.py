"""Reference SQL (DuckDB dialect) stating what jobs return, for testing.

Each query reads the desk's tables registered as views under their own names
(``rate_lines``, ``cell_patches``, ``contract_headers``, ``port_lookup``,
``sheet_cells``). The SQL is written independently of the Spark plans: the
import report, for example, is the legacy chain of left joins, one per
charge, rather than the aggregate-and-explode plan the library runs.
"""

from __future__ import annotations

from ratedesk import schema as S

# Unicode white space as Java's (?U)\s sees it, plus the separators 0x1c-0x1f.
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
CODED_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
SPEC_PRICE = r"([+-]?[0-9]+(\.[0-9]+)?|[A-Z]{3}|[+-]?[0-9]+(\.[0-9]+)? [A-Z]{3})"


def _q(names):
    return ", ".join(f"'{n}'" for n in names)


def norm(c: str) -> str:
    return f"trim(regexp_replace(coalesce({c}, 'nan'), '{WS}', ' ', 'g'))"


def coded_amount(c: str) -> str:
    t = f"string_split({norm(c)}, ' ')"
    return (
        f"(CASE WHEN len({t}) = 2 AND {t}[1] <> '0' AND regexp_full_match({t}[1], '{CODED_NUMBER}') "
        f"THEN TRY_CAST({t}[1] AS DOUBLE) "
        f"WHEN len({t}) = 1 AND regexp_full_match({t}[1], '[0-9]+') AND {t}[1] <> '0' "
        f"THEN TRY_CAST({t}[1] AS DOUBLE) END)"
    )


def coded_currency(c: str) -> str:
    t = f"string_split({norm(c)}, ' ')"
    return (
        f"(CASE WHEN len({t}) = 2 THEN {t}[2] "
        f"WHEN len({t}) = 1 AND NOT regexp_full_match({t}[1], '[0-9]+') THEN {t}[1] END)"
    )


def _spec_text(c: str) -> str:
    return f"trim(regexp_replace({c}, '{WS}', ' ', 'g'))"


def spec_raw_amount(c: str) -> str:
    t = _spec_text(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{SPEC_PRICE}') AND regexp_matches({t}, '^[+-]?[0-9]') "
        f"THEN CAST(regexp_extract({t}, '^([+-]?[0-9]+(\\.[0-9]+)?)', 1) AS DOUBLE) END)"
    )


def spec_amount(c: str) -> str:
    return f"(CASE WHEN {spec_raw_amount(c)} <> 0 THEN {spec_raw_amount(c)} END)"


def spec_currency(c: str) -> str:
    t = _spec_text(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{SPEC_PRICE}') AND regexp_matches({t}, '[A-Z]{{3}}$') "
        f"THEN regexp_extract({t}, '([A-Z]{{3}})$', 1) END)"
    )


def spec_zero(c: str) -> str:
    return f"coalesce({spec_raw_amount(c)} = 0, false)"


def coded_vote(c1: str, c2: str, c3: str) -> str:
    return f"(CASE WHEN {c2} IS NOT DISTINCT FROM {c3} THEN {c2} ELSE {c1} END)"


def spec_vote(c1: str, c2: str, c3: str) -> str:
    return (
        f"(CASE WHEN {c1} = {c2} THEN {c1} WHEN {c1} = {c3} THEN {c1} WHEN {c2} = {c3} THEN {c2} "
        f"ELSE coalesce({c1}, {c2}, {c3}) END)"
    )


def prices_sql(profile: str, src: str = "") -> str:
    """currency, "20DC", "40DC", "40HC" of a row."""
    p = src
    if profile == "coded":
        a, c, vote = coded_amount, coded_currency, coded_vote
    else:
        a, c, vote = spec_amount, spec_currency, spec_vote
    cur = vote(c(f"{p}raw_20dry"), c(f"{p}raw_40dry"), c(f"{p}raw_40hdry"))
    return (
        f"{cur} AS currency, {a(p + 'raw_20dry')} AS \"20DC\", {a(p + 'raw_40dry')} AS \"40DC\", "
        f"{a(p + 'raw_40hdry')} AS \"40HC\""
    )


_TEXT = ", ".join(c for c in S.RATE_COLUMNS[2:])
DISTINCT_ROWS = f"rl AS (SELECT DISTINCT workbook_id, row_idx, {_TEXT} FROM rate_lines)"

_winners = (
    "pw AS (SELECT workbook_id, row_idx, column_name, new_value FROM ("
    " SELECT *, row_number() OVER (PARTITION BY workbook_id, row_idx, column_name"
    " ORDER BY issued_at DESC, patch_id DESC) AS rn FROM cell_patches"
    f" WHERE column_name IN ({_q(S.PATCHABLE_COLUMNS)})) WHERE rn = 1)"
)
_pivot = "pa AS (SELECT workbook_id, row_idx, " + ", ".join(
    f"bool_or(column_name = '{c}') AS h_{c}, max(new_value) FILTER (WHERE column_name = '{c}') AS v_{c}"
    for c in S.PATCHABLE_COLUMNS
) + " FROM pw GROUP BY workbook_id, row_idx)"
_patched = "patched AS (SELECT rl.workbook_id, rl.row_idx, " + ", ".join(
    f"CASE WHEN pa.h_{c} THEN pa.v_{c} ELSE rl.{c} END AS {c}" if c in S.PATCHABLE_COLUMNS else f"rl.{c}"
    for c in S.RATE_COLUMNS[2:]
) + " FROM rl LEFT JOIN pa ON rl.workbook_id = pa.workbook_id AND rl.row_idx = pa.row_idx)"
_kept = (
    "kept AS (SELECT *, coalesce(load_port, receipt) AS origin, coalesce(discharge_port, delivery) AS destination"
    " FROM patched WHERE service_mode = 'CY/CY' AND commodity = 'FAK' AND rate_basis = 'PER_CONTAINER')"
)
PATCHED = ",\n".join([DISTINCT_ROWS, _winners, _pivot, _patched])
KEPT = ",\n".join([PATCHED, _kept])
CURRENT = (
    "cur AS (SELECT workbook_id, customer, carrier, contract_number, received_at FROM ("
    " SELECT *, row_number() OVER (PARTITION BY workbook_id ORDER BY received_at DESC,"
    " contract_number ASC NULLS LAST, customer ASC NULLS LAST, carrier ASC NULLS LAST) AS rn"
    " FROM contract_headers) WHERE rn = 1)"
)
LANE = "workbook_id, effective_date, expiry_date, origin, destination, commodity"


def _lane_eq(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in S.LANE)


def _cells(src: str, cells: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT workbook_id, row_idx, '{label}' AS equipment, {c} AS raw FROM {src}" for c, label in cells.items()
    )


ORACLE_SQL: dict[str, str] = {}

ORACLE_SQL["filter_rates"] = f"""WITH {DISTINCT_ROWS}
SELECT * FROM rl WHERE service_mode = 'CY/CY' AND commodity = 'FAK' AND rate_basis = 'PER_CONTAINER'"""

ORACLE_SQL["resolve_ports"] = f"""WITH {DISTINCT_ROWS}
SELECT workbook_id, row_idx, coalesce(load_port, receipt) AS origin,
       coalesce(discharge_port, delivery) AS destination FROM rl"""

ORACLE_SQL["patch_cells"] = f"""WITH {PATCHED}
SELECT * FROM patched"""

ORACLE_SQL["charge_flags"] = f"""WITH {KEPT}
SELECT workbook_id, row_idx, charge,
       CAST(CASE WHEN charge = 'OHC' THEN 1 ELSE 0 END AS INTEGER) AS has_ohc,
       CAST(CASE WHEN charge = 'DHC' THEN 1 ELSE 0 END AS INTEGER) AS has_dhc
FROM kept"""

ORACLE_SQL["lane_thc"] = f"""WITH {KEPT}
SELECT {LANE},
  CAST(sum(CASE WHEN charge = 'OHC' THEN 1 ELSE 0 END) AS BIGINT) AS ohc_rows,
  CAST(sum(CASE WHEN charge = 'DHC' THEN 1 ELSE 0 END) AS BIGINT) AS dhc_rows,
  CASE WHEN effective_date IS NULL OR expiry_date IS NULL OR origin IS NULL OR destination IS NULL
            OR commodity IS NULL THEN NULL
       WHEN sum(CASE WHEN charge = 'OHC' THEN 1 ELSE 0 END) = 1 AND sum(CASE WHEN charge = 'DHC' THEN 1 ELSE 0 END) = 0 THEN 'OTHC'
       WHEN sum(CASE WHEN charge = 'OHC' THEN 1 ELSE 0 END) = 0 AND sum(CASE WHEN charge = 'DHC' THEN 1 ELSE 0 END) = 1 THEN 'DTHC'
       WHEN sum(CASE WHEN charge = 'OHC' THEN 1 ELSE 0 END) = 1 AND sum(CASE WHEN charge = 'DHC' THEN 1 ELSE 0 END) = 1 THEN 'BOTH'
       ELSE 'NONE' END AS thc_used
FROM kept GROUP BY workbook_id, effective_date, expiry_date, origin, destination, commodity"""


def _zero_priced(p: str = "") -> str:
    z = " OR ".join(spec_zero(f"{p}{c}") for c in S.KEPT_EQUIPMENT)
    a = " AND ".join(f"{spec_amount(p + c)} IS NULL" for c in S.KEPT_EQUIPMENT)
    return f"(({z}) AND {a})"


def _tokens(c: str) -> str:
    return f"list_filter(regexp_split_to_array(coalesce({c}, ''), '[^A-Za-z0-9]+'), lambda x: x <> '')"


def _lists(code: str) -> str:
    return f"(list_contains({_tokens('inclusive_surcharges')}, '{code}') OR (charge IS NOT DISTINCT FROM '{code}' AND {_zero_priced()}))"


ORACLE_SQL["lane_thc_spec"] = f"""WITH {KEPT},
l AS (SELECT {LANE}, bool_or({_lists('OHC')}) AS has_ohc, bool_or({_lists('DHC')}) AS has_dhc FROM kept GROUP BY ALL)
SELECT *, CASE WHEN has_ohc AND has_dhc THEN 'BOTH' WHEN has_ohc THEN 'OTHC' WHEN has_dhc THEN 'DTHC' ELSE 'NONE' END
  AS thc_used FROM l"""

ORACLE_SQL["inclusive_codes"] = f"""WITH {KEPT}
SELECT workbook_id, row_idx, charge,
  list_sort(list_distinct(list_concat({_tokens('inclusive_surcharges')},
    CASE WHEN charge IN ('OHC', 'DHC') AND {_zero_priced()} THEN [charge] ELSE [] END))) AS codes
FROM kept"""

ORACLE_SQL["lane_index"] = f"""WITH {KEPT},
l AS (SELECT {LANE}, min(row_idx) AS first_row, count(*) AS rows FROM kept GROUP BY ALL)
SELECT {LANE}, first_row,
  CAST(row_number() OVER (PARTITION BY workbook_id ORDER BY first_row) - 1 AS BIGINT) AS lane_no, rows FROM l"""

ORACLE_SQL["charge_first_seen"] = f"""WITH {KEPT}
SELECT charge, arg_min(workbook_id, (workbook_id, row_idx)) AS first_workbook,
  arg_min(row_idx, (workbook_id, row_idx)) AS first_row, count(*) AS rows, count(DISTINCT workbook_id) AS workbooks
FROM kept WHERE charge IS NOT NULL GROUP BY charge"""

_ANY_SPEC = " OR ".join(f"{spec_amount(c)} IS NOT NULL" for c in S.KEPT_EQUIPMENT)

ORACLE_SQL["charges_with_prices"] = f"""WITH {KEPT}
SELECT workbook_id, charge, count(*) AS rows,
  CAST(sum(CASE WHEN {_ANY_SPEC} THEN 1 ELSE 0 END) AS BIGINT) AS priced_rows,
  sum(CASE WHEN {_ANY_SPEC} THEN 1 ELSE 0 END) > 0 AS kept
FROM kept WHERE charge IN ({_q(S.GLOSSARY)}) GROUP BY workbook_id, charge"""

ORACLE_SQL["filter_reject_summary"] = f"""WITH {PATCHED}
SELECT workbook_id, count(*) AS rows,
  CAST(sum(CASE WHEN service_mode = 'CY/CY' THEN 0 ELSE 1 END) AS BIGINT) AS bad_service_mode,
  CAST(sum(CASE WHEN commodity = 'FAK' THEN 0 ELSE 1 END) AS BIGINT) AS bad_commodity,
  CAST(sum(CASE WHEN rate_basis = 'PER_CONTAINER' THEN 0 ELSE 1 END) AS BIGINT) AS bad_rate_basis,
  CAST(sum(CASE WHEN service_mode = 'CY/CY' AND commodity = 'FAK' AND rate_basis = 'PER_CONTAINER' THEN 1 ELSE 0 END)
       AS BIGINT) AS kept
FROM patched GROUP BY workbook_id"""

ORACLE_SQL["current_contracts"] = f"""WITH {CURRENT},
v AS (SELECT workbook_id, count(*) AS versions FROM (SELECT DISTINCT * FROM contract_headers) GROUP BY workbook_id)
SELECT cur.*, v.versions FROM cur JOIN v USING (workbook_id)"""

ORACLE_SQL["unknown_port_names"] = f"""WITH {KEPT},
u AS (SELECT workbook_id, 'origin' AS role, origin AS name FROM kept
      UNION ALL SELECT workbook_id, 'destination', destination FROM kept)
SELECT workbook_id, role, name, count(*) AS rows FROM u
WHERE name IS NOT NULL AND name NOT IN (SELECT port_name FROM port_lookup)
GROUP BY ALL"""

ORACLE_SQL["ambiguous_port_names"] = """SELECT port_name, list_sort(list_distinct(list(port_code))) AS codes,
  count(*) AS rows FROM port_lookup GROUP BY port_name HAVING count(DISTINCT port_code) >= 2"""

ORACLE_SQL["lane_port_codes"] = f"""WITH {KEPT}, l AS (SELECT DISTINCT {LANE} FROM kept)
SELECT l.*, o.port_code AS origin_code, d.port_code AS destination_code
FROM l LEFT JOIN port_lookup o ON l.origin = o.port_name LEFT JOIN port_lookup d ON l.destination = d.port_name"""

ORACLE_SQL["base_rates"] = f"""WITH {KEPT},
b AS (SELECT workbook_id, row_idx, effective_date, expiry_date, origin, destination, commodity, {prices_sql('spec')}
      FROM kept WHERE charge = 'BAS')
SELECT b.workbook_id, b.row_idx, b.effective_date, b.expiry_date, b.origin, b.destination, b.commodity,
  o.port_code AS origin_code, d.port_code AS destination_code, b.currency, b."20DC", b."40DC", b."40HC"
FROM b LEFT JOIN port_lookup o ON b.origin = o.port_name LEFT JOIN port_lookup d ON b.destination = d.port_name"""

ORACLE_SQL["unpriced_lanes"] = f"""WITH {KEPT}
SELECT {LANE}, CAST(sum(CASE WHEN charge = 'BAS' THEN 1 ELSE 0 END) AS BIGINT) AS bas_rows, count(*) AS rows
FROM kept GROUP BY ALL
HAVING NOT coalesce(bool_or(charge = 'BAS' AND ({_ANY_SPEC})), false)"""

ORACLE_SQL["late_deliveries"] = """WITH p AS (SELECT workbook_id, row_idx, min(received_at) AS f, max(received_at) AS l,
  count(*) AS n FROM rate_lines GROUP BY ALL),
w AS (SELECT workbook_id, min(f) AS first_received, max(l) AS latest FROM p GROUP BY ALL)
SELECT w.workbook_id, w.first_received, count(*) AS rows,
  CAST(sum(CASE WHEN p.f > w.first_received + INTERVAL 24 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  CAST(sum(CASE WHEN p.n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS redelivered_rows,
  CAST(date_diff('second', w.first_received, w.latest) AS BIGINT) AS max_delay_seconds
FROM p JOIN w USING (workbook_id) GROUP BY w.workbook_id, w.first_received, w.latest"""

ORACLE_SQL["patch_audit"] = f"""WITH {DISTINCT_ROWS},
p AS (SELECT *, row_number() OVER (PARTITION BY workbook_id, row_idx, column_name
      ORDER BY issued_at DESC, patch_id DESC) AS rk FROM cell_patches)
SELECT p.patch_id, p.workbook_id, p.row_idx, p.column_name,
  CASE WHEN p.column_name NOT IN ({_q(S.PATCHABLE_COLUMNS)}) THEN 'unknown_column'
       WHEN rl.workbook_id IS NULL THEN 'missing_row'
       WHEN p.rk > 1 THEN 'superseded' ELSE 'applied' END AS status,
  CASE WHEN p.column_name IN ({_q(S.PATCHABLE_COLUMNS)}) AND rl.workbook_id IS NOT NULL THEN
    CASE p.column_name {' '.join(f"WHEN '{c}' THEN rl.{c}" for c in S.PATCHABLE_COLUMNS)} END END AS old_value
FROM p LEFT JOIN rl ON p.workbook_id = rl.workbook_id AND p.row_idx = rl.row_idx"""

ORACLE_SQL["duplicate_rate_rows"] = f"""WITH {DISTINCT_ROWS}
SELECT workbook_id, min(row_idx) AS first_row, count(*) AS rows, list_sort(list(row_idx)) AS row_idxs,
  count(DISTINCT (raw_20dry, raw_40dry, raw_40hdry)) AS price_variants
FROM rl GROUP BY workbook_id, effective_date, expiry_date, receipt, load_port, discharge_port, delivery,
  service_mode, commodity, charge, rate_basis
HAVING count(*) >= 2"""

ORACLE_SQL["rates_valid_on"] = f"""WITH {KEPT}, {CURRENT}
SELECT k.workbook_id, k.row_idx, cur.carrier, k.origin, k.destination, k.charge, {prices_sql('spec', 'k.')}
FROM kept k LEFT JOIN cur USING (workbook_id)
WHERE k.charge IN ({_q(S.GLOSSARY)}) AND k.effective_date <= DATE '2026-01-15' AND DATE '2026-01-15' <= k.expiry_date"""

_BASE = ORACLE_SQL["base_rates"].replace("WITH ", "", 1)
_BASE_CTE = _BASE[: _BASE.index("\nSELECT b.workbook_id")]
_BASE_ROWS = _BASE[_BASE.index("\nSELECT b.workbook_id") + 1 :]

ORACLE_SQL["lane_price_spread"] = f"""WITH {_BASE_CTE}, br AS ({_BASE_ROWS}),
o AS (SELECT DISTINCT origin_code, destination_code, currency, workbook_id, row_idx, "40HC" FROM br
      WHERE origin_code IS NOT NULL AND destination_code IS NOT NULL AND currency IS NOT NULL)
SELECT origin_code, destination_code, currency, count(*) AS offers, count(DISTINCT workbook_id) AS workbooks,
  count("40HC") AS priced, min("40HC") AS min_40hc, max("40HC") AS max_40hc, avg("40HC") AS avg_40hc
FROM o GROUP BY ALL"""

ORACLE_SQL["cheapest_base_rate"] = f"""WITH {_BASE_CTE}, {CURRENT}, br AS ({_BASE_ROWS}),
o AS (SELECT DISTINCT origin_code, destination_code, currency, workbook_id, row_idx, effective_date, expiry_date, "40HC"
      FROM br WHERE origin_code IS NOT NULL AND destination_code IS NOT NULL AND currency IS NOT NULL
      AND "40HC" IS NOT NULL),
m AS (SELECT *, min("40HC") OVER (PARTITION BY origin_code, destination_code, currency) AS mn FROM o)
SELECT m.origin_code, m.destination_code, m.currency, m.workbook_id, m.row_idx, cur.carrier, m.effective_date,
  m.expiry_date, m."40HC" FROM m LEFT JOIN cur USING (workbook_id) WHERE m."40HC" = m.mn"""

ORACLE_SQL["carrier_lane_coverage"] = f"""WITH {KEPT}, {CURRENT},
k AS (SELECT kept.*, cur.carrier AS carrier_ FROM kept LEFT JOIN cur USING (workbook_id))
SELECT carrier_ AS carrier, count(DISTINCT workbook_id) AS workbooks,
  count(DISTINCT CASE WHEN origin IS NOT NULL AND destination IS NOT NULL THEN (origin, destination) END) AS routes,
  count(DISTINCT origin) AS origins, count(DISTINCT destination) AS destinations, count(*) AS rows
FROM k GROUP BY carrier_"""

ORACLE_SQL["expiring_contracts"] = f"""WITH {KEPT}, {CURRENT},
e AS (SELECT workbook_id, max(expiry_date) AS last_expiry FROM kept WHERE expiry_date IS NOT NULL GROUP BY ALL)
SELECT e.workbook_id, cur.customer, cur.carrier, cur.contract_number, e.last_expiry,
  CAST(e.last_expiry - DATE '2026-01-15' AS INTEGER) AS days_left
FROM e LEFT JOIN cur USING (workbook_id)
WHERE e.last_expiry BETWEEN DATE '2026-01-15' AND DATE '2026-01-15' + INTERVAL 30 DAY"""


def _report_sql() -> str:
    """The coded report as the legacy chain of left joins, one per charge."""
    joins, cols = [], []
    for i, code in enumerate(S.TEMPLATE_CHARGES):
        joins.append(
            f"LEFT JOIN (SELECT {LANE}, currency, \"20DC\", \"40DC\", \"40HC\" FROM priced WHERE charge = '{code}') c{i}"
            f" ON {_lane_eq('l', f'c{i}')}"
        )
        cols += [f'c{i}.{m} AS "{code}, {m}"' if m == "currency" else f'c{i}."{m}" AS "{code}, {m}"' for m in S.MEASURES]
    thc = (
        "CASE WHEN t.ohc = 1 AND t.dhc = 0 THEN 'OTHC' WHEN t.ohc = 0 AND t.dhc = 1 THEN 'DTHC' "
        "WHEN t.ohc = 1 AND t.dhc = 1 THEN 'BOTH' ELSE 'NONE' END"
    )
    return f"""WITH {KEPT}, {CURRENT},
priced AS (SELECT kept.*, {prices_sql('coded')} FROM kept),
l AS (SELECT DISTINCT {LANE} FROM kept),
t AS (SELECT {LANE}, sum(CASE WHEN charge = 'OHC' THEN 1 ELSE 0 END) AS ohc,
      sum(CASE WHEN charge = 'DHC' THEN 1 ELSE 0 END) AS dhc FROM kept
      WHERE effective_date IS NOT NULL AND expiry_date IS NOT NULL AND origin IS NOT NULL
        AND destination IS NOT NULL AND commodity IS NOT NULL GROUP BY ALL),
offt AS (SELECT {LANE}, charge, count(*) AS n FROM kept
         WHERE charge IS NOT NULL AND charge NOT IN ({_q(S.TEMPLATE_CHARGES)}) GROUP BY ALL),
offf AS (SELECT {LANE}, CAST(product(n) AS BIGINT) AS f FROM offt GROUP BY ALL)
SELECT l.workbook_id, l.effective_date AS "Rate - Valid from", l.expiry_date AS "Rate - Valid to",
  l.origin AS "Origin Port (name)", o.port_code AS "Origin Port (code)",
  l.destination AS "Destination Port (name)", d.port_code AS "Destination Port (code)",
  cur.customer AS "Customer", cur.carrier AS "Carrier", cur.contract_number AS "Contract Number",
  l.commodity AS "Commodity", CASE WHEN t.workbook_id IS NULL THEN NULL ELSE {thc} END AS "THC Used",
  {", ".join(cols)}
FROM l LEFT JOIN t ON {_lane_eq('l', 't')}
{chr(10).join(joins)}
LEFT JOIN offf ON {_lane_eq('l', 'offf')}
CROSS JOIN LATERAL (SELECT unnest(range(coalesce(offf.f, 1)))) AS rep(k)
LEFT JOIN port_lookup o ON l.origin = o.port_name
LEFT JOIN port_lookup d ON l.destination = d.port_name
LEFT JOIN cur ON l.workbook_id = cur.workbook_id"""


ORACLE_SQL["rate_report"] = _report_sql()

_CONTRACT_RATES = f"""cr AS (SELECT workbook_id, row_idx, customer, carrier, origin, destination, charge, effective_date, expiry_date, {prices_sql('spec')}
  FROM kept JOIN cur USING (workbook_id)
  WHERE charge IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL AND customer IS NOT NULL AND carrier IS NOT NULL)"""

# Every day of every row, the newest row of each day, then runs of days with one price.
ORACLE_SQL["rate_calendar"] = f"""WITH {KEPT}, {CURRENT.replace("received_at FROM (", "received_at AS sent_at FROM (")}, {_CONTRACT_RATES},
sent AS (SELECT workbook_id, row_idx, max(received_at) AS received_at FROM rate_lines GROUP BY ALL),
days AS (SELECT cr.*, received_at, unnest(range(effective_date, expiry_date + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
  FROM cr JOIN sent USING (workbook_id, row_idx)),
won AS (SELECT customer, carrier, origin, destination, charge, day, currency, "20DC", "40DC", "40HC" FROM days
  QUALIFY row_number() OVER (PARTITION BY customer, carrier, origin, destination, charge, day
    ORDER BY received_at DESC, workbook_id DESC, row_idx DESC) = 1),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY customer, carrier, origin, destination, charge, currency, "20DC", "40DC", "40HC"
  ORDER BY day) AS INTEGER) AS run FROM won)
SELECT customer, carrier, origin, destination, charge, min(day) AS valid_from, max(day) AS valid_to, currency, "20DC", "40DC", "40HC"
FROM runs GROUP BY customer, carrier, origin, destination, charge, currency, "20DC", "40DC", "40HC", run"""

ORACLE_SQL["sheet_revision_diff"] = f"""WITH {KEPT}, {CURRENT}, {_CONTRACT_RATES},
e AS (SELECT DISTINCT workbook_id, origin, destination, charge, currency, "20DC", "40DC", "40HC" FROM cr),
s AS (SELECT workbook_id, customer, carrier, lag(workbook_id) OVER (PARTITION BY customer, carrier ORDER BY first, workbook_id) AS prev
  FROM (SELECT DISTINCT workbook_id, customer, carrier FROM cr)
  JOIN (SELECT workbook_id, min(received_at) AS first FROM rate_lines GROUP BY ALL) USING (workbook_id)),
one AS (SELECT s.workbook_id AS w, prev, e.* FROM s JOIN e ON e.workbook_id = s.workbook_id WHERE prev IS NOT NULL),
two AS (SELECT s.workbook_id AS w, prev, e.* FROM s JOIN e ON e.workbook_id = prev),
fresh AS (SELECT * EXCLUDE (workbook_id) FROM one EXCEPT SELECT * EXCLUDE (workbook_id) FROM two),
gone AS (SELECT * EXCLUDE (workbook_id) FROM two EXCEPT SELECT * EXCLUDE (workbook_id) FROM one),
c AS (SELECT *, CASE WHEN (w, origin, destination, charge) IN (SELECT (w, origin, destination, charge) FROM two) THEN 'new_price' ELSE 'added' END AS change FROM fresh
  UNION ALL SELECT *, CASE WHEN (w, origin, destination, charge) IN (SELECT (w, origin, destination, charge) FROM one) THEN 'old_price' ELSE 'dropped' END FROM gone)
SELECT w AS workbook_id, c.prev AS prev_workbook_id, customer, carrier, change, origin, destination, charge, currency, "20DC", "40DC", "40HC"
FROM c JOIN s ON s.workbook_id = w"""

def _handling(end: str, code: str, flag: str) -> str:
    same = " AND ".join(f"h.{c} IS NOT DISTINCT FROM b.{c}" for c in [*S.LANE, "currency"])
    own = f"(SELECT CASE WHEN min(\"40HC\") = max(\"40HC\") THEN min(\"40HC\") END FROM p h WHERE h.charge = '{code}' AND {same})"
    usual = f"(SELECT median(\"40HC\") FROM p h WHERE h.charge = '{code}' AND h.{end} = b.{end} AND h.currency = b.currency)"
    return f"CASE WHEN {flag} THEN 0 END AS z_{end}, {own} AS o_{end}, {usual} AS u_{end}"


ORACLE_SQL["thc_comparable_rates"] = f"""WITH {KEPT},
p AS MATERIALIZED (SELECT row_idx, charge, {LANE}, {prices_sql('spec')} FROM kept),
l AS (SELECT {LANE}, bool_or({_lists('OHC')}) AS has_ohc, bool_or({_lists('DHC')}) AS has_dhc FROM kept GROUP BY ALL),
b AS (SELECT p.*, has_ohc, has_dhc FROM p JOIN l ON {_lane_eq('p', 'l')} WHERE charge = 'BAS' AND currency IS NOT NULL AND "40HC" IS NOT NULL),
t AS (SELECT *, {_handling('origin', 'OHC', 'has_ohc')}, {_handling('destination', 'DHC', 'has_dhc')} FROM b)
SELECT workbook_id, row_idx, origin, destination, currency, "40HC", coalesce(z_origin, o_origin, u_origin) AS origin_thc,
  coalesce(z_destination, o_destination, u_destination) AS destination_thc, "40HC" + origin_thc + destination_thc AS total_40hc,
  (coalesce(z_origin, o_origin) IS NULL AND u_origin IS NOT NULL) OR (coalesce(z_destination, o_destination) IS NULL AND u_destination IS NOT NULL) AS estimated
FROM t"""

_GLOSSARY = _q(S.GLOSSARY)
_TOKENS = "regexp_split_to_array(coalesce(inclusive_surcharges, ''), '[^A-Za-z0-9]+')"
_EACH_CURRENCY = ", ".join(f"{spec_currency(c)} AS c{i}" for i, c in enumerate(S.KEPT_EQUIPMENT, 1))

ORACLE_SQL["charge_slice"] = f"""WITH {KEPT}, p AS (SELECT workbook_id, row_idx, effective_date, expiry_date, origin, destination, commodity,
  {prices_sql('coded')} FROM kept WHERE charge = 'OHC')
SELECT * RENAME (currency AS ohc_currency, "20DC" AS ohc_20dc, "40DC" AS ohc_40dc, "40HC" AS ohc_40hc) FROM p"""

ORACLE_SQL["inclusive_conflicts"] = f"""WITH {KEPT}, p AS (SELECT workbook_id, row_idx, charge, {prices_sql('spec')} FROM kept
  WHERE charge IN ({_GLOSSARY}) AND list_contains({_TOKENS}, charge))
SELECT * FROM p WHERE coalesce("20DC", "40DC", "40HC") IS NOT NULL"""

ORACLE_SQL["thc_disagreements"] = f"""WITH a AS ({ORACLE_SQL['lane_thc']}),
b AS ({ORACLE_SQL['lane_thc_spec']})
SELECT {', '.join('a.' + c for c in S.LANE)}, a.thc_used AS coded_thc, b.thc_used AS spec_thc, ohc_rows, dhc_rows
FROM a JOIN b ON {_lane_eq('a', 'b')} WHERE a.thc_used IS DISTINCT FROM b.thc_used"""

ORACLE_SQL["contract_amendments"] = f"""WITH {CURRENT}, v AS (SELECT DISTINCT * FROM contract_headers)
SELECT v.workbook_id, count(*) AS versions,
  coalesce(list_sort(list(DISTINCT v.contract_number) FILTER (WHERE v.contract_number IS NOT NULL)), []) AS contract_numbers,
  any_value(cur.contract_number) AS current, min(v.received_at) AS first_received, max(v.received_at) AS last_received
FROM v JOIN cur USING (workbook_id) GROUP BY v.workbook_id HAVING count(*) >= 2"""

ORACLE_SQL["charge_code_variants"] = f"""WITH {PATCHED}, f AS (SELECT charge, workbook_id,
  translate(regexp_replace(charge, '^{WS}|{WS}$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
  FROM patched WHERE charge IS NOT NULL AND charge NOT IN ({_GLOSSARY}))
SELECT charge, count(*) AS rows, count(DISTINCT workbook_id) AS workbooks, folded, CASE WHEN folded IN ({_GLOSSARY}) THEN folded END AS glossary_match
FROM f GROUP BY charge, folded"""

_BAD_PRICE = " OR ".join(
    f"({c} IS NOT NULL AND regexp_replace({c}, '^{WS}|{WS}$', '', 'g') <> '' AND {spec_raw_amount(c)} IS NULL AND {spec_currency(c)} IS NULL)"
    for c in S.KEPT_EQUIPMENT
)
_CHECKS = {
    "bad_price": _BAD_PRICE,
    "expiry_before_effective": "expiry_date < effective_date",
    "missing_charge": "charge IS NULL",
    "missing_date": "effective_date IS NULL OR expiry_date IS NULL",
    "no_destination": "discharge_port IS NULL AND delivery IS NULL",
    "no_origin": "load_port IS NULL AND receipt IS NULL",
    "redelivered": "n > 1",
    "unknown_charge": f"charge NOT IN ({_GLOSSARY})",
}
ORACLE_SQL["rate_lines_validate"] = f"""WITH {DISTINCT_ROWS}, c AS (SELECT workbook_id, row_idx, count(*) AS n FROM rate_lines GROUP BY ALL),
r AS (SELECT workbook_id, row_idx, list_filter([{', '.join(f"CASE WHEN {test} THEN '{code}' END" for code, test in _CHECKS.items())}], lambda x: x IS NOT NULL) AS reasons
  FROM rl JOIN c USING (workbook_id, row_idx))
SELECT *, len(list_filter(reasons, lambda x: x <> 'redelivered')) = 0 AS valid FROM r"""

# Prices of a lane's charges that are quoted once, summed per currency.
ORACLE_SQL["all_in_price"] = f"""WITH {KEPT}, p AS (SELECT DISTINCT {LANE}, charge, {prices_sql('spec')} FROM kept WHERE charge IN ({_GLOSSARY})),
n AS (SELECT *, count(*) OVER (PARTITION BY {LANE}, charge) AS tuples FROM p),
l AS (SELECT {LANE}, max(tuples) AS most, count(DISTINCT currency) AS currencies FROM n GROUP BY ALL),
t AS (SELECT {LANE}, currency, coalesce(list_sort(list(charge) FILTER (WHERE tuples = 1)), []) AS charges,
  sum("20DC") FILTER (WHERE tuples = 1) AS total_20dc, sum("40DC") FILTER (WHERE tuples = 1) AS total_40dc, sum("40HC") FILTER (WHERE tuples = 1) AS total_40hc
  FROM n WHERE currency IS NOT NULL GROUP BY ALL)
SELECT t.*, most = 1 AND currencies = 1 AS complete FROM t JOIN l ON {_lane_eq('t', 'l')}"""
