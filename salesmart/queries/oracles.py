"""DuckDB statements of what each job returns, used to test the Spark jobs.

Each constant is one SQL statement over the input tables, registered as views
under their table names.  The statements are written independently of the Spark
plans, in the most literal form of each rule (for example the dense months x keys
grid for the sales mart and the plain OR join for catalogue matching), so that
agreement also tests the rewrites the Spark jobs use.  Shared layers (current
stage, fact, legacy history, combined history, marts) are CTE text composed into
the statements.
"""

from __future__ import annotations

from salesmart import rules

# -- column expressions -------------------------------------------------------------


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '\\p{{Zs}}', '', 'g')"


def int_expr(c: str) -> str:
    s = _strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '-?[0-9]+') THEN try_cast({s} AS BIGINT) END)"


def wide_decimal_expr(c: str) -> str:
    s = f"replace({_strip(c)}, ',', '.')"
    return (f"(CASE WHEN regexp_full_match({s}, '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN try_cast({s} AS DECIMAL(38,18)) END)")


def dec_expr(c: str, p: int = 11, s: int = 3) -> str:
    return f"try_cast(round({wide_decimal_expr(c)}, {s}) AS DECIMAL({p},{s}))"


DATE_RE = "([0-9]{1,2})[^0-9]([0-9]{1,2})[^0-9]([0-9]{4})([^0-9].*)?"


def date_expr(c: str) -> str:
    parts = [f"regexp_extract({c}, '^{DATE_RE}$', {i})" for i in (3, 2, 1)]
    iso = f"{parts[0]} || '-' || lpad({parts[1]}, 2, '0') || '-' || lpad({parts[2]}, 2, '0')"
    return f"(CASE WHEN regexp_full_match({c}, '{DATE_RE}') THEN try_cast({iso} AS DATE) END)"


def month_expr(c: str) -> str:
    re_ = "([0-9]{1,2})[^0-9]([0-9]{4})"
    iso = f"regexp_extract({c}, '^{re_}$', 2) || '-' || lpad(regexp_extract({c}, '^{re_}$', 1), 2, '0') || '-01'"
    return f"(CASE WHEN regexp_full_match({c}, '{re_}') THEN try_cast({iso} AS DATE) END)"


def _ratio_half_up(a: str, b: str) -> str:
    """a / b rounded half away from zero, in exact integer arithmetic."""
    return f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"


def blank_expr(c: str) -> str:
    return f"({_strip(c)} = '')"


def fold_expr(c: str, letters: str = "АС") -> str:
    out = c
    for cyr, lat in (("А", "A"), ("С", "C")):
        if cyr in letters:
            out = f"regexp_replace({out}, '^{cyr}', '{lat}')"
    return out


def title_expr(c: str) -> str:
    return ("array_to_string(list_transform(string_split(lower(" + c + "), '-'), lambda p: "
            "array_to_string(list_transform(string_split(p, ' '), lambda w: upper(w[1]) || w[2:]), ' ')), '-')")


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def direction_expr(cp: str, country: str, code: str) -> str:
    firms = " ".join(f"WHEN {code} IS NULL AND {cp} = {_q(f)} THEN {_q(lbl)}" for f, lbl in rules.DIRECTION_OVERRIDES.items())
    codes = ", ".join(_q(x) for x in rules.CIS_COUNTRY_CODES)
    return (f"(CASE {firms} WHEN {code} IN ({codes}) THEN '{rules.CIS_PREFIX}' || {title_expr(country)} "
            f"ELSE '{rules.OTHER_EXPORT_PREFIX}' || {title_expr(country)} END)")


def market_group_expr(c: str) -> str:
    whens = " ".join(f"WHEN starts_with({c}, {_q(p)}) THEN {_q(lbl)}" for p, lbl in rules.MARKET_GROUP_PREFIXES)
    return f"(CASE WHEN {c} IS NULL THEN NULL {whens} ELSE {_q(rules.MARKET_GROUP_DEFAULT)} END)"


def plant_expr(c: str) -> str:
    whens = " ".join(f"WHEN contains({c}, {_q(s)}) THEN {_q(lbl)}" for s, lbl in rules.PLANT_SUBSTRINGS)
    return f"(CASE {whens} ELSE {_q(rules.PLANT_DEFAULT)} END)"


def nsafe(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


SOURCE = ["annex_id", "counterparty", "counterparty_id", "contract", "contract_id", "annex_no", "contract_month",
          "ship_month", "variant", "drawing", "kit_name", "cab_drawing", "division", "ordered_qty", "currency", "price",
          "discount_pct", "net_price", "shipped_qty", "completion_pct", "cost_amount", "revenue", "invoice_no",
          "country", "country_code", "pps_date", "fx_rate", "invoice_date", "waybill_no", "loose_parts_amount"]
STAGE_COLS = ", ".join(["extracted_at", "load_date", *SOURCE])
KEY = ["division", "counterparty", "drawing", "variant", "direction"]
KEY_SQL = ", ".join(KEY)

# -- shared layers ----------------------------------------------------------------------

STAGE_CTE = f"""
latest AS (SELECT load_date, max(extracted_at) AS extracted_at FROM kit_sales_extracts GROUP BY load_date),
stage AS (SELECT {", ".join("e." + c for c in ["extracted_at", "load_date", *SOURCE])}
          FROM kit_sales_extracts e JOIN latest l ON e.load_date = l.load_date AND e.extracted_at = l.extracted_at)"""

MEMBERS_CTE = """
cp_month AS (SELECT counterparty_id, load_date, min(counterparty) AS name FROM stage
             WHERE counterparty_id IS NOT NULL AND trim(counterparty_id, ' ') <> '' AND counterparty IS NOT NULL
             GROUP BY counterparty_id, load_date),
cp_name AS (SELECT counterparty_id AS source_id, arg_max(name, load_date) AS name FROM cp_month GROUP BY counterparty_id),
dim_cp AS (SELECT m.source_id, n.name FROM
             (SELECT DISTINCT counterparty_id AS source_id FROM stage
              WHERE counterparty_id IS NOT NULL AND trim(counterparty_id, ' ') <> '') m
           LEFT JOIN cp_name n ON m.source_id = n.source_id)"""

FACT_SELECT = f"""
SELECT s.load_date AS period, s.annex_id, s.counterparty_id AS counterparty_source_id, d.name AS counterparty,
  s.contract, s.contract_id, s.annex_no,
  {date_expr("s.contract_month")} AS contract_month, {date_expr("s.ship_month")} AS ship_month,
  s.variant, {fold_expr("s.drawing")} AS drawing, s.kit_name, s.cab_drawing,
  CASE WHEN s.division = '' THEN NULL ELSE s.division END AS division,
  {int_expr("s.ordered_qty")} AS ordered_qty, s.currency,
  {dec_expr("s.price")} AS price, {dec_expr("s.discount_pct", 6, 3)} AS discount_pct,
  {dec_expr("s.net_price")} AS net_price, {int_expr("s.shipped_qty")} AS shipped_qty,
  {dec_expr("s.completion_pct")} AS completion_pct, {dec_expr("s.cost_amount")} AS cost_amount,
  {dec_expr("s.revenue")} AS revenue, s.invoice_no, s.country, s.country_code,
  {direction_expr("d.name", "s.country", "s.country_code")} AS direction,
  s.fx_rate, {date_expr("s.invoice_date")} AS invoice_date, s.waybill_no, s.loose_parts_amount"""

FACT_CTE = STAGE_CTE + "," + MEMBERS_CTE + f""",
fact AS ({FACT_SELECT}
  FROM stage s LEFT JOIN dim_cp d ON s.counterparty_id = d.source_id)"""

_renames = " ".join(f"WHEN counterparty = {_q(o)} THEN {_q(n)}" for o, n in rules.LEGACY_COUNTERPARTY_RENAMES.items())
_code_re = rules.DRAWING_CODE_PATTERN

LEGACY_CTE = f"""
legacy_fact AS (
  SELECT {month_expr("shipment_month")} AS period,
    CASE {_renames} ELSE counterparty END AS counterparty,
    treaty AS contract, application_no AS annex_no, {month_expr("shipment_month")} AS ship_month,
    regexp_replace(equipment, '{rules.VARIANT_PREFIX_PATTERN}', '') AS variant,
    {fold_expr(f"NULLIF(regexp_extract(kit_drawing_number, '({_code_re})', 1), '')")} AS drawing,
    regexp_replace(kit_drawing_number, '{_code_re} ', '') AS kit_name,
    replace(drawing_number_pf, ' ', '') AS cab_drawing,
    try_cast(round(quantity, 0) AS BIGINT) AS ordered_qty, currency,
    try_cast(kit_price AS DECIMAL(11,3)) AS price, try_cast(discount AS DECIMAL(6,3)) AS discount_pct,
    try_cast(discounted_package_price AS DECIMAL(11,3)) AS net_price, pf_cabins_quantity AS shipped_qty,
    CASE WHEN quantity IS NOT NULL AND quantity <> 0
         THEN try_cast({_ratio_half_up("CAST(pf_cabins_quantity AS HUGEINT) * 100000", "CAST(quantity * 1000 AS HUGEINT)")} AS DECIMAL(11,3)) END
      AS completion_pct,
    try_cast(the_amount_of_realtion_in_purchase_prices AS DECIMAL(11,3)) AS cost_amount,
    try_cast(amount_of_realtion_pf_cabins + amount_of_realtion_placer - the_amount_of_realtion_in_purchase_prices
             AS DECIMAL(11,3)) AS revenue,
    invoice_no, course AS fx_rate, {date_expr("invoice_date")} AS invoice_date, torg12_no AS waybill_no,
    {date_expr("torg12_date")} AS waybill_date, CAST(amount_of_realtion_placer AS DECIMAL(13,3)) AS loose_parts_amount
  FROM kit_sales_legacy WHERE kit_drawing_number IS NOT NULL)"""

COMBINED_COLS = ["period", "annex_id", "counterparty_source_id", "counterparty", "contract", "contract_id", "annex_no",
                 "contract_month", "ship_month", "variant", "drawing", "kit_name", "cab_drawing", "division",
                 "ordered_qty", "currency", "price", "discount_pct", "net_price", "shipped_qty", "completion_pct",
                 "cost_amount", "revenue", "invoice_no", "country", "country_code", "direction", "fx_rate",
                 "invoice_date", "waybill_no"]

_legacy_nulls = {"annex_id": "CAST(NULL AS VARCHAR)", "counterparty_source_id": "CAST(NULL AS VARCHAR)",
                 "contract_id": "CAST(NULL AS VARCHAR)", "contract_month": "CAST(NULL AS DATE)",
                 "division": "CAST(NULL AS VARCHAR)", "counterparty": "m.name", "country": "p.country",
                 "country_code": "c.code",
                 "direction": direction_expr("m.name", "p.country", "c.code")}

COMBINED_CTE = FACT_CTE + "," + LEGACY_CTE + f""",
combined AS (
  SELECT 'current' AS source, {", ".join(COMBINED_COLS)} FROM fact WHERE period >= DATE '{rules.CURRENT_FIRST_MONTH}'
  UNION ALL
  SELECT 'legacy' AS source, {", ".join(_legacy_nulls.get(c, "l." + c) + " AS " + c for c in COMBINED_COLS)}
  FROM legacy_fact l
  LEFT JOIN (SELECT name FROM dim_cp WHERE name IS NOT NULL) m ON l.counterparty = m.name
  LEFT JOIN (SELECT DISTINCT counterparty, country FROM stage) p ON l.counterparty = p.counterparty
  LEFT JOIN (SELECT DISTINCT country AS name, country_code AS code FROM stage
             WHERE country IS NOT NULL OR country_code IS NOT NULL) c ON p.country = c.name
  WHERE l.period BETWEEN DATE '{rules.LEGACY_FIRST_MONTH}' AND DATE '{rules.LEGACY_LAST_MONTH}')"""


MONTHLY_CTE = f""",
monthly AS (SELECT period AS month, {KEY_SQL}, CAST(sum(shipped_qty) AS BIGINT) AS units FROM combined GROUP BY ALL)"""

#: Each month beside the same key a year earlier, for months that have any sales rows.
YEAR_EARLIER_SQL = f"""
SELECT coalesce(m.month, e.month) AS month, {", ".join(f"CASE WHEN m.month IS NULL THEN e.{k} ELSE m.{k} END AS {k}" for k in KEY)},
  m.units, e.units AS units_py
FROM monthly m FULL JOIN (SELECT * REPLACE (CAST(month + INTERVAL 1 YEAR AS DATE) AS month) FROM monthly) e
  ON m.month = e.month AND {nsafe("m", "e", KEY)}
WHERE coalesce(m.month, e.month) IN (SELECT month FROM monthly) AND coalesce(m.units, e.units) IS NOT NULL"""


def _with_year_totals(rows: str) -> str:
    """Rows of units and units_py with their running totals of the calendar year."""
    return f""",
sales AS (SELECT month, {KEY_SQL}, units, units_py,
    CAST(sum(units) OVER so_far AS BIGINT) AS units_ytd, CAST(sum(units_py) OVER so_far AS BIGINT) AS units_pytd
  FROM ({rows})
  WINDOW so_far AS (PARTITION BY year(month), division, counterparty, drawing, direction ORDER BY month
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""


SALES_CTE = COMBINED_CTE + MONTHLY_CTE + _with_year_totals(YEAR_EARLIER_SQL)

CATALOGUE_CTE = f""",
cat AS (SELECT product_id, model, code65, manufacturer, product, division FROM product_catalogue
        WHERE upper(replace(manufacturer, ' ', '')) = '{rules.CATALOGUE_MANUFACTURER}'
          AND product <> '{rules.CATALOGUE_EXCLUDED_PRODUCT}'),
matches AS (SELECT d.drawing, c.product_id, c.model, c.code65, c.manufacturer, c.product, c.division
            FROM (SELECT DISTINCT drawing FROM combined WHERE drawing IS NOT NULL) d JOIN cat c
              ON d.drawing = c.model OR (replace(d.drawing, '-00', '-') = {fold_expr("c.code65")} AND c.model <> ''))"""

CLASSES_CTE = f""",
classes AS (SELECT c.product_id, c.code65, k.property_value AS product_class FROM product_catalogue c
            LEFT JOIN (SELECT * FROM product_classifier WHERE property_name = '{rules.CLASS_PROPERTY}') k
              ON {fold_expr("c.code65", "А")} = {fold_expr("k.product_name", "А")})"""

_money = "CAST(NULL AS DECIMAL(12,2))"
CLASSIFIED_CTE = SALES_CTE + CATALOGUE_CTE + CLASSES_CTE + f""",
classified AS (SELECT s.month, s.direction, coalesce(s.division, m.division) AS division, m.manufacturer,
   k.product_class, m.product, m.code65, s.units, {_money} AS turnover, {_money} AS turnover_ex_vat,
   {_money} AS refund_ex_vat, s.units_py, {_money} AS turnover_py, {_money} AS turnover_ex_vat_py,
   {_money} AS refund_ex_vat_py, s.units_ytd, s.units_pytd,
   {market_group_expr("s.direction")} AS market_group, {plant_expr("m.manufacturer")} AS plant
  FROM sales s LEFT JOIN matches m ON s.drawing = m.drawing LEFT JOIN classes k ON m.product_id = k.product_id)"""

CONTROL_CTE = f""",
control AS (SELECT load_date, extracted_at, count(*) AS rows,
   CAST(coalesce(sum({int_expr("shipped_qty")}), 0) AS BIGINT) AS units_total,
   count(*) FILTER (WHERE shipped_qty IS NOT NULL AND NOT {blank_expr("shipped_qty")} AND {int_expr("shipped_qty")} IS NULL) AS bad_values
  FROM kit_sales_extracts GROUP BY load_date, extracted_at),
control_totals AS (SELECT c.*, c.extracted_at = max(c.extracted_at) OVER (PARTITION BY c.load_date) AS is_latest FROM control c)"""


def _w(sql: str) -> str:
    return "WITH " + sql.lstrip().lstrip(",")


# -- contracting ----------------------------------------------------------------------


def _contracting_sql(months_cte: str) -> str:
    """Report for every (period, plan_date) row of ``months``."""
    w = [f"CAST(round(l.plan * {x}, 0) AS BIGINT)" for x in ("0.7", "0.2", "0.05")]
    live_measures = ("l.opening_backlog, l.plan, {0} AS plan_w1, {1} AS plan_w2, {2} AS plan_w3, "
                     "l.plan - {0} - {1} - {2} AS plan_w4, l.plan AS issued_actual, l.closing_backlog, "
                     "l.next_month_shipments, l.prev_month_shipments").format(*w)
    keys = ["period", "direction", "manufacturer", "payment_kind", "product_kind"]
    measures = ["opening_backlog", "plan", "plan_w1", "plan_w2", "plan_w3", "plan_w4", "issued_actual",
                "closing_backlog", "next_month_shipments", "prev_month_shipments",
                "frozen_plan", "frozen_w1", "frozen_w2", "frozen_w3", "frozen_w4"]
    return _w(COMBINED_CTE + "," + months_cte + f""",
live_raw AS (SELECT mo.period, c.direction,
    CAST(sum(CASE WHEN c.contract_month >= mo.period AND c.ship_month < mo.period THEN c.shipped_qty END) AS BIGINT) AS opening_backlog,
    CAST(sum(CASE WHEN date_trunc('month', c.ship_month) = mo.period THEN c.shipped_qty END) AS BIGINT) AS plan,
    CAST(sum(CASE WHEN date_trunc('month', c.ship_month) <= mo.period AND date_trunc('month', c.contract_month) > mo.period THEN c.shipped_qty END) AS BIGINT) AS closing_backlog,
    CAST(sum(CASE WHEN date_trunc('month', c.ship_month) = mo.period + INTERVAL 1 MONTH AND date_trunc('month', c.contract_month) = mo.period THEN c.shipped_qty END) AS BIGINT) AS next_month_shipments,
    CAST(sum(CASE WHEN date_trunc('month', c.ship_month) = mo.period AND date_trunc('month', c.contract_month) = mo.period - INTERVAL 1 MONTH THEN c.shipped_qty END) AS BIGINT) AS prev_month_shipments
  FROM months mo JOIN combined c ON c.ship_month > mo.period - INTERVAL {rules.CONTRACTING_LOOKBACK_MONTHS} MONTH
  WHERE c.direction IS NOT NULL GROUP BY mo.period, c.direction),
live AS (SELECT l.period, l.direction, '{rules.CONTRACTING_MANUFACTURER}' AS manufacturer,
    '{rules.CONTRACTING_PAYMENT_KIND}' AS payment_kind, '{rules.CONTRACTING_PRODUCT_KIND}' AS product_kind,
    {live_measures} FROM live_raw l),
first_minute AS (SELECT mo.period, mo.plan_date, date_trunc('minute', min(p.ts)) AS minute
    FROM months mo JOIN contracting_plans p ON p.plan_date = mo.plan_date GROUP BY mo.period, mo.plan_date),
frozen AS (SELECT f.period, p.direction, p.manufacturer, p.payment_kind, p.product_kind,
    CAST(sum(p.plan) AS BIGINT) AS frozen_plan, CAST(sum(p.plan_w1) AS BIGINT) AS frozen_w1,
    CAST(sum(p.plan_w2) AS BIGINT) AS frozen_w2, CAST(sum(p.plan_w3) AS BIGINT) AS frozen_w3,
    CAST(sum(p.plan_w4) AS BIGINT) AS frozen_w4, CAST(min(p.ts) AS DATE) AS frozen_on
    FROM first_minute f JOIN contracting_plans p ON p.plan_date = f.plan_date AND date_trunc('minute', p.ts) = f.minute
    WHERE p.product_kind = '{rules.CONTRACTING_PRODUCT_KIND}'
    GROUP BY f.period, p.direction, p.manufacturer, p.payment_kind, p.product_kind),
merged AS (SELECT {", ".join(f"coalesce(l.{k}, f.{k}) AS {k}" for k in keys)},
    {", ".join("l." + x for x in measures[:10])}, {", ".join("f." + x for x in measures[10:])}, f.frozen_on
    FROM live l FULL JOIN frozen f ON {nsafe('l', 'f', keys)})
SELECT CAST(period AS DATE) AS period, direction, CAST(NULL AS VARCHAR) AS dealer, manufacturer, CAST(NULL AS VARCHAR) AS city,
  payment_kind, product_kind, {", ".join(measures)}, frozen_on
FROM merged WHERE direction IS NOT NULL AND NOT ({" AND ".join(x + " IS NULL" for x in measures)})""")


def _single_month(report_month: str, plan_date: str) -> str:
    return f"months AS (SELECT DATE '{report_month}' AS period, DATE '{plan_date}' AS plan_date)"


CONTRACTING_MART_SQL = _contracting_sql(_single_month("2024-06-01", "2024-06-10"))
CONTRACTING_MART_MONTH_CLOSE_SQL = _contracting_sql(_single_month("2024-05-01", "2024-05-20"))
CONTRACTING_HISTORY_SQL = _contracting_sql(
    "months AS (SELECT CAST(g AS DATE) AS period, CAST(g + INTERVAL 19 DAY AS DATE) AS plan_date "
    "FROM generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(g))")

PLAN_VS_ACTUAL_SQL = "WITH history AS (" + CONTRACTING_HISTORY_SQL + """)
SELECT period, direction, manufacturer, payment_kind, issued_actual, frozen_plan,
  CASE WHEN frozen_plan <> 0 THEN CAST(issued_actual AS DOUBLE) * 100.0 / CAST(frozen_plan AS DOUBLE) END AS attainment_pct
FROM history WHERE frozen_plan IS NOT NULL OR issued_actual IS NOT NULL"""

FROZEN_PLAN_SNAPSHOT_SQL = f"""
WITH fm AS (SELECT date_trunc('minute', min(ts)) AS minute FROM contracting_plans WHERE plan_date = DATE '2024-06-10')
SELECT DATE '2024-06-10' AS plan_date, p.direction, p.manufacturer, p.payment_kind, p.product_kind,
  CAST(sum(p.plan) AS BIGINT) AS frozen_plan, CAST(sum(p.plan_w1) AS BIGINT) AS frozen_w1,
  CAST(sum(p.plan_w2) AS BIGINT) AS frozen_w2, CAST(sum(p.plan_w3) AS BIGINT) AS frozen_w3,
  CAST(sum(p.plan_w4) AS BIGINT) AS frozen_w4, CAST(min(p.ts) AS DATE) AS frozen_on
FROM contracting_plans p, fm
WHERE p.plan_date = DATE '2024-06-10' AND date_trunc('minute', p.ts) = fm.minute
  AND p.product_kind = '{rules.CONTRACTING_PRODUCT_KIND}'
GROUP BY p.direction, p.manufacturer, p.payment_kind, p.product_kind"""

PLAN_REVISIONS_SQL = f"""
WITH pm AS (SELECT plan_date, date_trunc('minute', ts) AS minute, sum(plan) AS total,
              sum(plan) FILTER (WHERE product_kind = '{rules.CONTRACTING_PRODUCT_KIND}') AS kit_total
            FROM contracting_plans GROUP BY ALL)
SELECT plan_date, count(*) AS minutes, CAST(min(minute) AS TIMESTAMP) AS first_minute,
  CAST(max(minute) AS TIMESTAMP) AS last_minute, CAST(arg_min_null(total, minute) AS BIGINT) AS first_total,
  CAST(arg_max_null(total, minute) AS BIGINT) AS last_total, CAST(arg_min_null(kit_total, minute) AS BIGINT) AS kit_first_total
FROM pm GROUP BY plan_date"""

PLAN_WEEK_SPLIT_CHECK_SQL = """
SELECT * FROM (
  SELECT plan_date, ts, direction, product_kind, plan, plan_w1, plan_w2, plan_w3, plan_w4,
    CASE WHEN plan_w1 IS NULL OR plan_w2 IS NULL OR plan_w3 IS NULL OR plan_w4 IS NULL THEN 'weeks_missing'
         WHEN plan_w1 + plan_w2 + plan_w3 + plan_w4 <> plan THEN 'sum_mismatch'
         WHEN plan_w1 <> CAST(round(plan * 0.7, 0) AS BIGINT) OR plan_w2 <> CAST(round(plan * 0.2, 0) AS BIGINT)
           OR plan_w3 <> CAST(round(plan * 0.05, 0) AS BIGINT) THEN 'split_differs' END AS issue
  FROM contracting_plans WHERE plan IS NOT NULL) WHERE issue IS NOT NULL"""

# -- stage --------------------------------------------------------------------------------

STAGE_LATEST_EXTRACTS_SQL = _w(STAGE_CTE) + "\nSELECT * FROM stage"

STAGE_AS_OF_SQL = f"""
WITH seen AS (SELECT * FROM kit_sales_extracts WHERE extracted_at <= TIMESTAMP '2023-06-15 00:00:00'),
l AS (SELECT load_date, max(extracted_at) AS extracted_at FROM seen GROUP BY load_date)
SELECT {", ".join("s." + c for c in ["extracted_at", "load_date", *SOURCE])}
FROM seen s JOIN l ON s.load_date = l.load_date AND s.extracted_at = l.extracted_at"""

STAGE_CONTROL_TOTALS_SQL = _w(CONTROL_CTE) + """
SELECT load_date, extracted_at, rows, units_total, bad_values, is_latest FROM control_totals"""

_rec = ", ".join(SOURCE)
EXTRACT_VERSION_CHANGES_SQL = f"""
WITH v AS (SELECT load_date, extracted_at, lag(extracted_at) OVER (PARTITION BY load_date ORDER BY extracted_at) AS prev
           FROM (SELECT DISTINCT load_date, extracted_at FROM kit_sales_extracts)),
cnt AS (SELECT load_date, extracted_at, {_rec}, count(*) AS n FROM kit_sales_extracts GROUP BY ALL),
cur AS (SELECT c.*, v.prev FROM cnt c JOIN v USING (load_date, extracted_at) WHERE v.prev IS NOT NULL),
prv AS (SELECT c.*, v.extracted_at AS nxt FROM cnt c JOIN v ON v.load_date = c.load_date AND v.prev = c.extracted_at),
pairs AS (SELECT coalesce(cur.load_date, prv.load_date) AS load_date, coalesce(cur.extracted_at, prv.nxt) AS extracted_at,
            coalesce(cur.n, 0) AS b, coalesce(prv.n, 0) AS a
          FROM cur FULL JOIN prv ON cur.load_date = prv.load_date AND cur.extracted_at = prv.nxt
            AND {" AND ".join(f"cur.{c} IS NOT DISTINCT FROM prv.{c}" for c in SOURCE)})
SELECT p.load_date, p.extracted_at, v.prev AS previous_extracted_at,
  CAST(sum(greatest(b - a, 0)) AS BIGINT) AS added, CAST(sum(greatest(a - b, 0)) AS BIGINT) AS removed,
  CAST(sum(least(a, b)) AS BIGINT) AS kept
FROM pairs p JOIN v ON v.load_date = p.load_date AND v.extracted_at = p.extracted_at
GROUP BY p.load_date, p.extracted_at, v.prev"""

STAGE_DUPLICATE_ROWS_SQL = _w(STAGE_CTE) + f"""
SELECT {STAGE_COLS}, count(*) AS copies FROM stage GROUP BY ALL HAVING count(*) > 1"""

EXTRACT_FRESHNESS_SQL = """
WITH b AS (SELECT load_date, extracted_at, count(*) AS n FROM kit_sales_extracts GROUP BY ALL)
SELECT load_date, count(*) AS extracts, min(extracted_at) AS first_extract, max(extracted_at) AS last_extract,
  CAST(date_diff('day', last_day(load_date), CAST(max(extracted_at) AS DATE)) AS INTEGER) AS days_after_month_end,
  CAST(arg_max(n, extracted_at) AS BIGINT) AS latest_rows
FROM b GROUP BY load_date"""

_runs = "runs AS (SELECT DISTINCT CAST(extracted_at AS DATE) AS run_date FROM kit_sales_extracts)"
MONTH_SLICES_FOR_RUNS_SQL = f"""
WITH {_runs},
s AS (SELECT run_date, CAST(k AS INTEGER) AS "offset",
        CAST(date_trunc('month', run_date) - k * INTERVAL 1 MONTH AS DATE) AS month_start
      FROM runs, range(0, 6) t(k))
SELECT run_date, "offset", month_start, last_day(month_start) AS month_end, strftime(month_start, '%Y%m%d') AS stdate,
  strftime(last_day(month_start), '%Y%m%d') AS enddate, 'fact' AS csttp FROM s"""

PLAN_CHECKPOINTS_SQL = f"""
WITH {_runs}
SELECT run_date, CAST(date_trunc('month', run_date) AS DATE) AS report_month,
  CAST(date_trunc('month', run_date) + INTERVAL (CASE WHEN day(run_date) < 10 THEN 0 WHEN day(run_date) < 20 THEN 9 ELSE 19 END) DAY AS DATE) AS plan_date,
  CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH AS DATE) AS close_report_month,
  CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH + INTERVAL 19 DAY AS DATE) AS close_plan_date
FROM runs"""

_api_fields = ["ApplicationID", "Counterparty", "CounterpartyID", "Treaty", "TreatyID", "ApplicationNo",
               "ApplicationContractingMonth", "ShipmentMonth", "Equipment", "KitDrawingNumber", "KitName",
               "DrawingNumberPF", "Division", "NumberOfKitsInTheApplication", "Currency", "KitPrice", "Discount",
               "DiscountedPackagePrice", "ShippedWithinTheSpecifiedPeriod", "Completed",
               "TheAmountOfRealtionInPurchasePrices", "Revenue", "Invoice", "Country", "CountryKode", "PPSDate",
               "Course", "NumberOfRealization", "NumberRealization", "TheAmountOfRealPlacer"]


def _field(api: str) -> str:
    v = f"json_extract(r, '$.\"{api}\"')"
    return (f"CASE WHEN json_type({v}) = 'VARCHAR' THEN json_extract_string(r, '$.\"{api}\"') "
            f"WHEN json_type({v}) = 'NULL' OR {v} IS NULL THEN NULL ELSE CAST({v} AS VARCHAR) END")


LAND_API_RESPONSES_SQL = f"""
WITH ok AS (SELECT request_id, requested_at, period_start,
              CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b
            FROM kit_sales_responses WHERE status = 200),
arr AS (SELECT request_id, requested_at, period_start, json_extract(b, '$.result') AS res FROM ok
        WHERE json_valid(b) AND json_type(b) = 'OBJECT' AND json_type(json_extract(b, '$.result')) = 'ARRAY'),
recs AS (SELECT request_id, requested_at, period_start, unnest(CAST(res AS JSON[])) AS r FROM arr)
SELECT request_id, requested_at AS extracted_at, period_start AS load_date,
  {", ".join(_field(a) + " AS " + c for a, c in zip(_api_fields, SOURCE))}
FROM recs"""

RESPONSE_REQUEST_SUMMARY_SQL = """
WITH r AS (SELECT *, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b FROM kit_sales_responses)
SELECT period_start, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS failed,
  count(DISTINCT page) FILTER (WHERE status = 200) AS pages,
  CAST(coalesce(sum(CASE WHEN status = 200 AND json_valid(b) AND json_type(json_extract(b, '$.result')) = 'ARRAY'
                      THEN json_array_length(json_extract(b, '$.result')) ELSE 0 END), 0) AS BIGINT) AS records,
  count(*) FILTER (WHERE starts_with(body, chr(65279))) AS bom_bodies
FROM r GROUP BY period_start"""

# -- fact layer --------------------------------------------------------------------------

BUILD_SALES_FACT_SQL = _w(FACT_CTE) + "\nSELECT * FROM fact"
BACKFILL_LEGACY_FACT_SQL = _w(LEGACY_CTE) + "\nSELECT * FROM legacy_fact"
COMBINED_FACT_SQL = _w(COMBINED_CTE) + "\nSELECT * FROM combined"
SALES_DIRECTIONS_SQL = _w(FACT_CTE) + "\nSELECT DISTINCT counterparty, country, country_code, direction FROM fact"

_cell_rules = ([(c, f"{int_expr(c)} IS NULL") for c in ("ordered_qty", "shipped_qty")]
           + [(c, f"{dec_expr(c, p, 3)} IS NULL") for c, p in (("price", 11), ("discount_pct", 6), ("net_price", 11),
                                                               ("completion_pct", 11), ("cost_amount", 11), ("revenue", 11))]
           + [(c, f"{date_expr(c)} IS NULL") for c in ("contract_month", "ship_month", "invoice_date")])
FACT_QUARANTINE_SQL = _w(STAGE_CTE) + "\n" + "\nUNION ALL\n".join(
    f"SELECT load_date, extracted_at, annex_id, '{c}' AS \"column\", {c} AS value FROM stage "
    f"WHERE {c} IS NOT NULL AND NOT {blank_expr(c)} AND {bad}" for c, bad in _cell_rules)

FACT_QUARANTINE_SUMMARY_SQL = _w(STAGE_CTE) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT load_date, '{c}' AS "column", count(*) FILTER (NOT {blank_expr(c)}) AS filled,
    count(*) FILTER (NOT {blank_expr(c)} AND {bad}) AS unparsed,
    count(*) FILTER (NOT {blank_expr(c)} AND {bad}) / nullif(count(*) FILTER (NOT {blank_expr(c)}), 0) AS unparsed_share
    FROM stage GROUP BY load_date""" for c, bad in _cell_rules)

LEGACY_DOUBLE_UPLOADS_SQL = f"""
WITH copies AS (SELECT *, count(*) AS n FROM kit_sales_legacy GROUP BY ALL),
months AS (SELECT {month_expr('shipment_month')} AS month, sum(n)::BIGINT AS rows,
                  list_reduce(list(n), lambda a, b: gcd(a, b)) AS uploads, sum(pf_cabins_quantity * n)::BIGINT AS units
           FROM copies GROUP BY 1)
SELECT month, rows, uploads, units, units - units // uploads AS surplus_units FROM months"""

RESTATE_FACT_WINDOW_SQL = f"""
WITH latest AS (SELECT load_date, max(extracted_at) AS extracted_at FROM kit_sales_extracts
                WHERE extracted_at < TIMESTAMP '2023-06-16 00:00:00' GROUP BY load_date),
stage AS (SELECT e.* FROM kit_sales_extracts e JOIN latest l ON e.load_date = l.load_date AND e.extracted_at = l.extracted_at),
{MEMBERS_CTE.strip()},
fact AS ({FACT_SELECT}
  FROM stage s LEFT JOIN dim_cp d ON s.counterparty_id = d.source_id)
SELECT * FROM fact WHERE period BETWEEN DATE '2023-01-01' AND DATE '2023-06-01'"""

# -- marts --------------------------------------------------------------------------------

SALES_MART_SQL = _w(SALES_CTE) + "\nSELECT * FROM sales"
SALES_MART_AS_WRITTEN_SQL = _w(COMBINED_CTE + MONTHLY_CTE + _with_year_totals(
    "SELECT *, CAST(NULL AS BIGINT) AS units_py FROM monthly WHERE units IS NOT NULL")) + "\nSELECT * FROM sales"
SALES_GRID_SQL = _w(COMBINED_CTE) + f""",
monthly AS (SELECT period AS month, {KEY_SQL}, CAST(sum(shipped_qty) AS BIGINT) AS units FROM combined GROUP BY ALL),
grid AS (SELECT m.month, k.* FROM (SELECT DISTINCT period AS month FROM combined) m,
         (SELECT DISTINCT {KEY_SQL} FROM combined) k)
SELECT g.month, {", ".join("g." + k for k in KEY)}, cur.units FROM grid g
LEFT JOIN monthly cur ON cur.month = g.month AND {nsafe('cur', 'g', KEY)}"""
CATALOGUE_MATCHES_SQL = _w(COMBINED_CTE + CATALOGUE_CTE) + "\nSELECT * FROM matches"
CLASSIFIER_LOOKUP_SQL = _w(CLASSES_CTE) + "\nSELECT * FROM classes"
CLASSIFIED_MART_SQL = _w(CLASSIFIED_CTE) + "\nSELECT * FROM classified"

# -- checks -------------------------------------------------------------------------------

CHECK_SOURCE_TOTAL_SQL = _w(CLASSIFIED_CTE + CONTROL_CTE) + """,
src AS (SELECT CAST(coalesce(sum(units_total), 0) AS BIGINT) AS s FROM control_totals
        WHERE load_date = DATE '2024-06-01' AND is_latest),
t AS (SELECT 'sales_mart' AS table_name, CAST(coalesce(sum(units), 0) AS BIGINT) AS t FROM sales WHERE month = DATE '2024-06-01'
      UNION ALL
      SELECT 'classified_mart', CAST(coalesce(sum(units), 0) AS BIGINT) FROM classified WHERE month = DATE '2024-06-01')
SELECT table_name, CAST(t AS VARCHAR) || '; ' || CAST(s AS VARCHAR) AS check_name,
  TIMESTAMP '2024-06-15 00:00:00' AS ts, t = s AS check_result FROM t, src"""

CHECK_FIXED_TOTAL_SQL = _w(CLASSIFIED_CTE) + f""",
t AS (SELECT 'sales_mart' AS table_name, CAST(sum(units) AS BIGINT) AS s FROM sales WHERE year(month) = {rules.FIXED_CHECK_YEAR}
      UNION ALL
      SELECT 'classified_mart', CAST(sum(units) AS BIGINT) FROM classified WHERE year(month) = {rules.FIXED_CHECK_YEAR})
SELECT table_name, 'comparison_with_target: {rules.FIXED_CHECK_TARGET}=' || CAST(s AS VARCHAR) AS check_name,
  TIMESTAMP '2025-01-01 00:00:00' AS ts, s = {rules.FIXED_CHECK_TARGET} AS check_result FROM t"""

_unparsed = " OR ".join(f"({c} IS NOT NULL AND NOT {blank_expr(c)} AND {bad})" for c, bad in _cell_rules)
CHECK_CONSTRAINTS_SQL = _w(FACT_CTE) + f"""
SELECT 'counterparty_id_missing' AS "check", CAST(count(*) FILTER (WHERE counterparty_id IS NULL OR trim(counterparty_id, ' ') = '') AS BIGINT) AS violations FROM stage
UNION ALL SELECT 'division_missing', count(*) FILTER (WHERE division IS NULL OR division = '') FROM stage
UNION ALL SELECT 'country_missing', count(*) FILTER (WHERE country IS NULL AND country_code IS NULL) FROM stage
UNION ALL SELECT 'counterparty_id_many_names', count(*) FROM (
  SELECT counterparty_id FROM stage WHERE counterparty_id IS NOT NULL AND trim(counterparty_id, ' ') <> '' AND counterparty IS NOT NULL
  GROUP BY counterparty_id HAVING count(DISTINCT counterparty) > 1)
UNION ALL SELECT 'country_many_codes', count(*) FROM (
  SELECT country FROM stage WHERE country IS NOT NULL GROUP BY country
  HAVING count(DISTINCT coalesce(country_code, chr(1) || 'null')) > 1)
UNION ALL SELECT 'direction_missing', count(*) FILTER (WHERE direction IS NULL) FROM fact
UNION ALL SELECT 'value_unparsed', count(*) FILTER (WHERE {_unparsed}) FROM stage
UNION ALL SELECT 'catalogue_id_repeated', count(*) FROM (SELECT product_id FROM product_catalogue GROUP BY product_id HAVING count(*) > 1)"""

MART_RECONCILIATION_SQL = _w(CLASSIFIED_CTE + CONTROL_CTE) + """,
months AS (SELECT period AS month, CAST(coalesce(sum(shipped_qty), 0) AS BIGINT) AS fact_units FROM combined GROUP BY period),
su AS (SELECT month, CAST(coalesce(sum(units), 0) AS BIGINT) AS u FROM sales GROUP BY month),
cu AS (SELECT month, CAST(coalesce(sum(units), 0) AS BIGINT) AS u FROM classified GROUP BY month)
SELECT m.month, ct.units_total AS stage_units, m.fact_units, coalesce(su.u, 0) AS sales_units,
  coalesce(cu.u, 0) AS classified_units, ct.units_total = coalesce(su.u, 0) AS stage_matches_sales,
  CASE WHEN ct.units_total IS NOT NULL THEN coalesce(su.u, 0) = coalesce(cu.u, 0) END AS sales_matches_classified
FROM months m LEFT JOIN control_totals ct ON ct.load_date = m.month AND ct.is_latest
LEFT JOIN su ON su.month = m.month LEFT JOIN cu ON cu.month = m.month"""

LEGACY_COUNTERPARTY_MATCHES_SQL = _w(STAGE_CTE + "," + MEMBERS_CTE + "," + LEGACY_CTE) + """
SELECT l.counterparty, count(*) AS legacy_rows,
  CAST(coalesce(any_value(m.n), 0) AS BIGINT) AS members, CAST(coalesce(any_value(c.n), 0) AS BIGINT) AS countries,
  CAST(greatest(coalesce(any_value(m.n), 0), 1) * greatest(coalesce(any_value(c.n), 0), 1) AS BIGINT) AS fan_out
FROM legacy_fact l
LEFT JOIN (SELECT name, count(*) AS n FROM dim_cp WHERE name IS NOT NULL GROUP BY name) m ON m.name = l.counterparty
LEFT JOIN (SELECT counterparty, count(DISTINCT country) AS n FROM stage WHERE country IS NOT NULL GROUP BY counterparty) c
  ON c.counterparty = l.counterparty
WHERE l.counterparty IS NOT NULL GROUP BY l.counterparty"""

# -- reports ------------------------------------------------------------------------------

UNITS_BY_DIRECTION_MONTH_SQL = _w(COMBINED_CTE) + f"""
SELECT period AS month, {market_group_expr("direction")} AS market_group, direction,
  CAST(sum(shipped_qty) AS BIGINT) AS units, count(*) AS rows, count(DISTINCT counterparty) AS counterparties
FROM combined GROUP BY period, direction"""

REVENUE_BY_COUNTERPARTY_YEAR_SQL = _w(COMBINED_CTE) + """
SELECT CAST(year(period) AS INTEGER) AS year, counterparty, currency, CAST(sum(revenue) AS DECIMAL(21,3)) AS revenue,
  CAST(sum(cost_amount) AS DECIMAL(21,3)) AS cost_amount, CAST(sum(shipped_qty) AS BIGINT) AS units, count(*) AS rows
FROM combined GROUP BY ALL"""

TOP_DRAWINGS_PER_YEAR_SQL = _w(COMBINED_CTE) + """,
t AS (SELECT CAST(year(period) AS INTEGER) AS year, drawing, CAST(sum(coalesce(shipped_qty, 0)) AS BIGINT) AS units
      FROM combined WHERE drawing IS NOT NULL GROUP BY ALL),
r AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY units DESC, drawing ASC) AS INTEGER) AS rank, drawing, units FROM t)
SELECT * FROM r WHERE rank <= 10"""

YOY_UNITS_BY_DIRECTION_SQL = _w(COMBINED_CTE) + """,
y AS (SELECT CAST(year(period) AS INTEGER) AS year, direction, CAST(sum(shipped_qty) AS BIGINT) AS units FROM combined GROUP BY ALL)
SELECT a.year, a.direction, a.units, b.units AS units_prev,
  CASE WHEN b.units <> 0 THEN CAST(a.units - b.units AS DOUBLE) * 100.0 / CAST(b.units AS DOUBLE) END AS change_pct
FROM y a LEFT JOIN y b ON b.year = a.year - 1 AND b.direction IS NOT DISTINCT FROM a.direction"""

NET_PRICE_CONSISTENCY_SQL = _w(FACT_CTE) + """,
e AS (SELECT *, try_cast(round(price * (1 - discount_pct * 0.01), 3) AS DECIMAL(11,3)) AS expected FROM fact
      WHERE price IS NOT NULL AND discount_pct IS NOT NULL AND net_price IS NOT NULL)
SELECT period, annex_id, drawing, price, discount_pct, net_price, expected,
  CAST(net_price - expected AS DECIMAL(12,3)) AS difference
FROM e WHERE abs(net_price - expected) > 0.01"""

LATE_REPORTED_SHIPMENTS_SQL = _w(FACT_CTE) + """,
f AS (SELECT period, CAST((year(period) * 12 + month(period)) - (year(ship_month) * 12 + month(ship_month)) AS INTEGER) AS lag_months,
        shipped_qty FROM fact WHERE ship_month IS NOT NULL)
SELECT period, lag_months, count(*) AS rows, CAST(sum(shipped_qty) AS BIGINT) AS units FROM f WHERE lag_months > 0 GROUP BY ALL"""

CONTRACT_TO_SHIPMENT_LAG_SQL = _w(FACT_CTE) + """
SELECT CAST(year(period) AS INTEGER) AS year,
  CAST((year(ship_month) * 12 + month(ship_month)) - (year(contract_month) * 12 + month(contract_month)) AS INTEGER) AS lag_months,
  count(*) AS rows, CAST(sum(shipped_qty) AS BIGINT) AS units
FROM fact WHERE contract_month IS NOT NULL AND ship_month IS NOT NULL GROUP BY ALL"""

FX_RATES_BY_MONTH_SQL = _w(FACT_CTE) + f""",
f AS (SELECT CAST(date_trunc('month', ship_month) AS DATE) AS month, currency, {wide_decimal_expr("fx_rate")} AS rate
      FROM fact WHERE ship_month IS NOT NULL)
SELECT month, currency, count(DISTINCT rate) AS rates, CAST(min(rate) AS DECIMAL(12,4)) AS min_rate,
  CAST(max(rate) AS DECIMAL(12,4)) AS max_rate, count(*) AS rows
FROM f WHERE rate IS NOT NULL GROUP BY ALL"""

LEGACY_CURRENT_OVERLAP_DIFF_SQL = _w(FACT_CTE + "," + LEGACY_CTE) + """,
l AS (SELECT period AS month, CAST(sum(shipped_qty) AS BIGINT) AS u FROM legacy_fact
      WHERE period BETWEEN DATE '2021-08-01' AND DATE '2022-07-01' GROUP BY period),
c AS (SELECT period AS month, CAST(sum(shipped_qty) AS BIGINT) AS u FROM fact
      WHERE period BETWEEN DATE '2021-08-01' AND DATE '2022-07-01' GROUP BY period)
SELECT coalesce(l.month, c.month) AS month, l.u AS legacy_units, c.u AS current_units, c.u - l.u AS difference
FROM l FULL JOIN c ON l.month = c.month"""

ANNEX_COMPLETION_SQL = _w(FACT_CTE) + f""",
a AS (SELECT annex_id, max(ordered_qty) AS ordered, CAST(sum(shipped_qty) AS BIGINT) AS shipped,
        count(DISTINCT date_trunc('month', ship_month)) AS months FROM fact WHERE annex_id IS NOT NULL GROUP BY annex_id)
SELECT annex_id, ordered, shipped, months,
  CASE WHEN ordered <> 0 THEN CAST({_ratio_half_up("CAST(shipped AS HUGEINT) * 100", "CAST(ordered AS HUGEINT)")} AS BIGINT) END AS completion_pct
FROM a"""

ORDER_BOOK_SQL = _w(FACT_CTE) + """,
f AS (SELECT *, CAST(coalesce(date_trunc('month', ship_month), period) AS DATE) AS shipped_in FROM fact WHERE annex_id IS NOT NULL),
named AS (SELECT annex_id, direction, row_number() OVER (PARTITION BY annex_id ORDER BY period DESC, direction) AS k FROM f WHERE direction IS NOT NULL),
annex AS (SELECT f.annex_id, any_value(n.direction) AS direction, coalesce(max(ordered_qty), 0) AS ordered,
    CAST(coalesce(date_trunc('month', min(contract_month)), min(shipped_in)) AS DATE) AS month
    FROM f LEFT JOIN named n ON n.annex_id = f.annex_id AND n.k = 1 GROUP BY f.annex_id),
moves AS (SELECT month, direction, ordered AS contracted, 0 AS shipped FROM annex
    UNION ALL SELECT f.shipped_in, a.direction, 0, coalesce(f.shipped_qty, 0) FROM f JOIN annex a ON a.annex_id = f.annex_id),
m AS (SELECT month, direction, sum(contracted) AS contracted, sum(shipped) AS shipped FROM moves GROUP BY month, direction),
book AS (SELECT *, sum(contracted - shipped) OVER (PARTITION BY direction ORDER BY month) AS closing FROM m)
SELECT month, direction, CAST(closing - contracted + shipped AS BIGINT), CAST(contracted AS BIGINT), CAST(shipped AS BIGINT), CAST(closing AS BIGINT) FROM book"""

_white = "[\\t\\n\\x{0B}\\f\\r\\x{85}\\p{Z}]"
COUNTRY_CODE_CONFLICTS_SQL = _w(STAGE_CTE) + f"""
SELECT upper(regexp_replace(country, '^{_white}+|{_white}+$', '', 'g')) AS norm,
  list_sort(list_distinct(list(country))) AS spellings,
  list_sort(list_distinct(list(country_code) FILTER (WHERE country_code IS NOT NULL AND trim(country_code, ' ') <> ''))) AS codes,
  count(*) AS rows, count(*) FILTER (WHERE country_code IS NULL OR trim(country_code, ' ') = '') AS missing_code_rows
FROM stage WHERE country IS NOT NULL GROUP BY 1"""

DIVISION_COVERAGE_SQL = _w(STAGE_CTE) + f"""
SELECT load_date, count(*) AS rows,
  count(*) FILTER (WHERE division IS NULL OR regexp_full_match(division, '{_white}*')) AS missing,
  CAST(count(*) FILTER (WHERE division IS NULL OR regexp_full_match(division, '{_white}*')) AS DOUBLE) / count(*) AS missing_share
FROM stage GROUP BY load_date"""

COUNTERPARTY_NAME_CHANGES_SQL = _w(STAGE_CTE) + """,
n AS (SELECT counterparty_id, counterparty AS name, min(load_date) AS first_month, max(load_date) AS last_month, count(*) AS rows
      FROM stage WHERE counterparty_id IS NOT NULL AND trim(counterparty_id, ' ') <> '' AND counterparty IS NOT NULL GROUP BY ALL),
k AS (SELECT n.*, count(*) OVER (PARTITION BY counterparty_id) AS names FROM n)
SELECT * FROM k WHERE names >= 2"""

UNMATCHED_CATALOGUE_DRAWINGS_SQL = _w(COMBINED_CTE + CATALOGUE_CTE) + """
SELECT drawing, CAST(sum(shipped_qty) AS BIGINT) AS units, count(*) AS rows, min(period) AS first_period, max(period) AS last_period
FROM combined WHERE drawing IS NOT NULL AND drawing NOT IN (SELECT drawing FROM matches) GROUP BY drawing"""

CATALOGUE_FANOUT_SQL = _w(COMBINED_CTE + CATALOGUE_CTE) + """,
m AS (SELECT drawing, count(*) AS matches, list_sort(list(product_id)) AS product_ids FROM matches GROUP BY drawing HAVING count(*) >= 2),
u AS (SELECT drawing, CAST(sum(coalesce(shipped_qty, 0)) AS BIGINT) AS units FROM combined WHERE drawing IS NOT NULL GROUP BY drawing)
SELECT m.drawing, m.matches, coalesce(u.units, 0) AS units, coalesce(u.units, 0) * (m.matches - 1) AS extra_units, m.product_ids
FROM m LEFT JOIN u ON u.drawing = m.drawing"""

# -- streams: their final state after the whole log ------------------------------------------

STREAM_MONTHLY_UNITS_SQL = _w(FACT_CTE) + """
SELECT f.period, f.direction, CAST(sum(f.shipped_qty) AS BIGINT) AS units, count(*) AS rows,
  max(l.extracted_at) AS as_of_extract
FROM fact f JOIN latest l ON l.load_date = f.period GROUP BY f.period, f.direction"""

STREAM_NEW_COUNTERPARTIES_SQL = """
WITH ids AS (SELECT * FROM kit_sales_extracts WHERE counterparty_id IS NOT NULL AND trim(counterparty_id, ' ') <> ''),
fe AS (SELECT counterparty_id, min(extracted_at) AS first_extracted_at FROM ids GROUP BY counterparty_id),
fl AS (SELECT i.counterparty_id, fe.first_extracted_at, min(i.load_date) AS first_load_date
       FROM ids i JOIN fe ON i.counterparty_id = fe.counterparty_id AND i.extracted_at = fe.first_extracted_at
       GROUP BY i.counterparty_id, fe.first_extracted_at)
SELECT fl.counterparty_id, fl.first_extracted_at, fl.first_load_date, min(i.counterparty) AS name
FROM fl JOIN ids i ON i.counterparty_id = fl.counterparty_id AND i.extracted_at = fl.first_extracted_at
  AND i.load_date = fl.first_load_date
GROUP BY fl.counterparty_id, fl.first_extracted_at, fl.first_load_date"""

COUNTERPARTY_ENTITY_RESOLUTION_SQL = "WITH RECURSIVE " + STAGE_CTE.strip() + """,
e AS (SELECT DISTINCT counterparty_id AS id, regexp_replace(upper(counterparty), '[^\\p{L}\\p{Nd}]', '', 'g') AS norm
      FROM stage WHERE counterparty_id IS NOT NULL AND trim(counterparty_id, ' ') <> '' AND counterparty IS NOT NULL),
adj AS (SELECT DISTINCT a.id AS a, b.id AS b FROM e a JOIN e b ON a.norm = b.norm),
reach(a, b) AS (SELECT a, b FROM adj UNION SELECT r.a, adj.b FROM reach r JOIN adj ON r.b = adj.a),
cl AS (SELECT a AS id, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT cl.id AS counterparty_id, cl.cluster_id,
  (SELECT count(*) FROM cl c2 WHERE c2.cluster_id = cl.cluster_id) AS ids_in_cluster,
  (SELECT count(DISTINCT e.norm) FROM e JOIN cl c3 ON c3.id = e.id WHERE c3.cluster_id = cl.cluster_id) AS names_in_cluster
FROM cl"""

FETCH_API_MONTHS_SQL = LAND_API_RESPONSES_SQL.replace(
    "FROM kit_sales_responses WHERE status = 200",
    "FROM kit_sales_responses WHERE status = 200 QUALIFY row_number() OVER "
    "(PARTITION BY period_start, page ORDER BY requested_at DESC, request_id DESC) = 1", 1)

# For every load month M: the last run whose window holds M is min(end, last day of M + 5 months);
# that run sees extracts taken before the next midnight; names come from that run's whole stage.
CATCH_UP_FACT_SQL = f"""
WITH months AS (
  SELECT DISTINCT load_date,
    CAST(least(DATE '2024-06-30', last_day(load_date + INTERVAL 5 MONTH)) + INTERVAL 1 DAY AS TIMESTAMP) AS cutoff
  FROM kit_sales_extracts
  WHERE load_date <= DATE '2024-06-30' AND last_day(load_date + INTERVAL 5 MONTH) >= DATE '2022-01-01'),
month_batch AS (SELECT m.load_date, m.cutoff, max(e.extracted_at) AS ea FROM months m
  JOIN kit_sales_extracts e ON e.load_date = m.load_date AND e.extracted_at < m.cutoff GROUP BY m.load_date, m.cutoff),
cutoffs AS (SELECT DISTINCT cutoff FROM month_batch),
seen AS (SELECT c.cutoff, e.load_date, max(e.extracted_at) AS ea FROM cutoffs c
  JOIN kit_sales_extracts e ON e.extracted_at < c.cutoff GROUP BY c.cutoff, e.load_date),
per_month AS (SELECT a.cutoff, e.counterparty_id, e.load_date, min(e.counterparty) AS name FROM seen a
  JOIN kit_sales_extracts e ON e.load_date = a.load_date AND e.extracted_at = a.ea
  WHERE e.counterparty_id IS NOT NULL AND trim(e.counterparty_id, ' ') <> '' AND e.counterparty IS NOT NULL
  GROUP BY a.cutoff, e.counterparty_id, e.load_date),
names AS (SELECT cutoff, counterparty_id, arg_max(name, load_date) AS name FROM per_month GROUP BY cutoff, counterparty_id)
SELECT s.load_date AS period, s.counterparty_id AS counterparty_source_id, n.name AS counterparty,
  {fold_expr("s.drawing")} AS drawing, s.variant, CASE WHEN s.division = '' THEN NULL ELSE s.division END AS division,
  {direction_expr("n.name", "s.country", "s.country_code")} AS direction,
  {date_expr("s.contract_month")} AS contract_month, {date_expr("s.ship_month")} AS ship_month,
  {int_expr("s.shipped_qty")} AS shipped_qty, {dec_expr("s.revenue")} AS revenue
FROM month_batch mb JOIN kit_sales_extracts s ON s.load_date = mb.load_date AND s.extracted_at = mb.ea
LEFT JOIN names n ON n.cutoff = mb.cutoff AND n.counterparty_id = s.counterparty_id"""

#: Rows of the combined history per feed and month; legacy names that resolve have an id, as have all values of current rows.
LOAD_STAR_HISTORY_SQL = _w(COMBINED_CTE) + """
SELECT source, period, count(*) AS rows, CAST(sum(shipped_qty) AS BIGINT) AS units,
  count(*) FILTER (CASE WHEN source = 'legacy' THEN counterparty IS NOT NULL ELSE trim(counterparty_source_id, ' ') <> '' END) AS with_counterparty,
  count(*) FILTER (country IS NOT NULL OR country_code IS NOT NULL) AS with_country, count(division) AS with_division
FROM combined GROUP BY source, period"""

ORACLES: dict[str, str] = {
    "stage_latest_extracts": STAGE_LATEST_EXTRACTS_SQL,
    "stage_as_of": STAGE_AS_OF_SQL,
    "stage_control_totals": STAGE_CONTROL_TOTALS_SQL,
    "extract_version_changes": EXTRACT_VERSION_CHANGES_SQL,
    "stage_duplicate_rows": STAGE_DUPLICATE_ROWS_SQL,
    "extract_freshness": EXTRACT_FRESHNESS_SQL,
    "month_slices_for_runs": MONTH_SLICES_FOR_RUNS_SQL,
    "plan_checkpoints": PLAN_CHECKPOINTS_SQL,
    "build_sales_fact": BUILD_SALES_FACT_SQL,
    "fact_quarantine": FACT_QUARANTINE_SQL,
    "restate_fact_window": RESTATE_FACT_WINDOW_SQL,
    "fact_quarantine_summary": FACT_QUARANTINE_SUMMARY_SQL,
    "legacy_double_uploads": LEGACY_DOUBLE_UPLOADS_SQL,
    "backfill_legacy_fact": BACKFILL_LEGACY_FACT_SQL,
    "combined_fact": COMBINED_FACT_SQL,
    "load_star_history": LOAD_STAR_HISTORY_SQL,
    "order_book": ORDER_BOOK_SQL,
    "sales_directions": SALES_DIRECTIONS_SQL,
    "sales_mart": SALES_MART_SQL,
    "sales_mart_as_written": SALES_MART_AS_WRITTEN_SQL,
    "sales_grid": SALES_GRID_SQL,
    "catalogue_matches": CATALOGUE_MATCHES_SQL,
    "classifier_lookup": CLASSIFIER_LOOKUP_SQL,
    "classified_mart": CLASSIFIED_MART_SQL,
    "check_source_total": CHECK_SOURCE_TOTAL_SQL,
    "check_fixed_total": CHECK_FIXED_TOTAL_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "mart_reconciliation": MART_RECONCILIATION_SQL,
    "legacy_counterparty_matches": LEGACY_COUNTERPARTY_MATCHES_SQL,
    "units_by_direction_month": UNITS_BY_DIRECTION_MONTH_SQL,
    "revenue_by_counterparty_year": REVENUE_BY_COUNTERPARTY_YEAR_SQL,
    "top_drawings_per_year": TOP_DRAWINGS_PER_YEAR_SQL,
    "yoy_units_by_direction": YOY_UNITS_BY_DIRECTION_SQL,
    "net_price_consistency": NET_PRICE_CONSISTENCY_SQL,
    "late_reported_shipments": LATE_REPORTED_SHIPMENTS_SQL,
    "contract_to_shipment_lag": CONTRACT_TO_SHIPMENT_LAG_SQL,
    "fx_rates_by_month": FX_RATES_BY_MONTH_SQL,
    "legacy_current_overlap_diff": LEGACY_CURRENT_OVERLAP_DIFF_SQL,
    "annex_completion": ANNEX_COMPLETION_SQL,
    "country_code_conflicts": COUNTRY_CODE_CONFLICTS_SQL,
    "division_coverage": DIVISION_COVERAGE_SQL,
    "counterparty_name_changes": COUNTERPARTY_NAME_CHANGES_SQL,
    "unmatched_catalogue_drawings": UNMATCHED_CATALOGUE_DRAWINGS_SQL,
    "catalogue_fanout": CATALOGUE_FANOUT_SQL,
    "counterparty_entity_resolution": COUNTERPARTY_ENTITY_RESOLUTION_SQL,
    "catch_up_fact": CATCH_UP_FACT_SQL,
}
