"""Reference SQL (DuckDB dialect) for the billing reports.

These statements restate what each report returns, written independently of
the Spark plans, over views named after the tables. The tests run them with
DuckDB on small tables and compare the results with the Spark jobs. The
shared steps are common table expressions; each report appends its own
final ``SELECT``.
"""

from __future__ import annotations

from ledgerwise.functions.periods import MONTH_ABBREVIATIONS, MONTH_NAMES
from ledgerwise.sources.tables import DEFAULT_EXPORT_ROOT

_WS = r"'^\s+|\s+$', '', 'g'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_WS})"


def _blank(expr: str) -> str:
    return f"({expr} IS NULL OR {_strip(expr)} = '')"


def _names(names: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


def _period_form_dates_sql(t: str) -> list[str]:
    """DuckDB expressions, one per accepted shape in order: the date under that shape, or NULL."""
    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({t}, '^{pattern}$', {i})"

    def num(pattern: str, i: int) -> str:
        return f"TRY_CAST({g(pattern, i)} AS INTEGER)"

    def dated(y: str, m: str, d: str) -> str:
        return f"try(make_date({y}, {m}, {d}))"

    ymd = r"(\d{4})-(\d{1,2})-(\d{1,2})"
    ymdt = r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})"
    ym = r"(\d{4})-(\d{1,2})"
    mdy = r"(\d{1,2})/(\d{1,2})/(\d{4})"
    mdyt = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})"
    name_dash = r"([A-Za-z]+)-(\d{4})"
    name_space = r"([A-Za-z]+) (\d{4})"
    my = r"(\d{1,2})-(\d{4})"
    full = _names(MONTH_NAMES)
    abbr = _names(MONTH_ABBREVIATIONS)

    def by_name(pattern: str, names: str) -> str:
        pos = f"nullif(list_position({names}, lower({g(pattern, 1)})), 0)"
        return f"CASE WHEN {pos} IS NOT NULL THEN {dated(num(pattern, 2), pos, '1')} END"

    cases = [
        (ymd, dated(num(ymd, 1), num(ymd, 2), num(ymd, 3))),
        (ymdt, f"CASE WHEN {num(ymdt, 4)} <= 23 AND {num(ymdt, 5)} <= 59 AND {num(ymdt, 6)} <= 59 "
               f"THEN {dated(num(ymdt, 1), num(ymdt, 2), num(ymdt, 3))} END"),
        (ym, dated(num(ym, 1), num(ym, 2), "1")),
        (mdy, dated(num(mdy, 3), num(mdy, 1), num(mdy, 2))),
        (mdyt, f"CASE WHEN {num(mdyt, 4)} <= 23 AND {num(mdyt, 5)} <= 59 "
               f"THEN {dated(num(mdyt, 3), num(mdyt, 1), num(mdyt, 2))} END"),
        (name_dash, by_name(name_dash, full)),
        (name_dash, by_name(name_dash, abbr)),
        (name_space, by_name(name_space, full)),
        (name_space, by_name(name_space, abbr)),
        (my, dated(num(my, 2), num(my, 1), "1")),
    ]
    return [f"CASE WHEN regexp_full_match({t}, '{p}') THEN {e} END" for p, e in cases]


def _period_date_sql(t: str) -> str:
    """DuckDB expression: the date of stripped period text ``t``, or NULL."""
    return "coalesce(" + ", ".join(_period_form_dates_sql(t)) + ")"


def _label_sql(date: str, fmt: str) -> str:
    """DuckDB expression: the date formatted with a per-row strftime format."""
    out = fmt
    for directive in ("%Y", "%y", "%m", "%d", "%B", "%b"):
        out = f"replace({out}, '{directive}', strftime({date}, '{directive}'))"
    return out


def _amount_sql(raw: str) -> str:
    s = _strip(raw)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DECIMAL(18,4)) END")


_MEASURES = (("MTDcharges", "MTDcharges"), ("MTDpayments", "MTDpayments"),
             ("EngageAdjustments", "EngageAdjustments"), ("Charge", "Charge"),
             ("Total Payment", "Total_Payment"), ("Adjustment", "Adjustment"))

_ROOT = DEFAULT_EXPORT_ROOT.rstrip("/")

# Common steps: spec facts, the export tree, current files, header matching,
# detail rows, summary and the keyed summary of reconcilable systems.
BILLING_BASE_CTES = f"""
WITH
spec_targets AS (
  SELECT system_code, list(DISTINCT target_column) AS targets,
         bool_or(aggregate IS NOT NULL) AS has_agg
  FROM header_maps GROUP BY system_code
),
systems AS (
  SELECT s.*, coalesce(t.targets, []) AS targets, coalesce(t.has_agg, false) AS has_agg,
         CASE WHEN list_contains(t.targets, 'Date Post') THEN 'Date Post'
              WHEN list_contains(t.targets, 'Month') THEN 'Month' END AS period_column
  FROM source_systems s LEFT JOIN spec_targets t USING (system_code)
),
systems_r AS (
  SELECT *, period_column IS NOT NULL AND list_contains(targets, 'MTDcharges')
            AND list_contains(targets, 'MTDpayments')
            AND list_contains(targets, 'EngageAdjustments') AS reconcilable
  FROM systems
),
spec AS (
  SELECT DISTINCT system_code, map_order, source_header, target_column, aggregate, not_empty,
         lower({_strip('source_header')}) AS normalized
  FROM header_maps
),
scanned AS (
  SELECT DISTINCT f.file_id, f.file_path, f.size_bytes, f.modified_at, f.lead_bytes, f.headers,
         regexp_extract(f.file_path, '^{_ROOT}/([^/]+)/([^/]+)/([^/]+)$', 1) AS source_system,
         regexp_extract(f.file_path, '^{_ROOT}/([^/]+)/([^/]+)/([^/]+)$', 2) AS practice,
         regexp_extract(f.file_path, '^{_ROOT}/([^/]+)/([^/]+)/([^/]+)$', 3) AS file_name
  FROM export_files f
  WHERE regexp_full_match(f.file_path, '{_ROOT}/[^/]+/[^/]+/[^/]+')
),
tree AS (
  SELECT sc.*, s.config_rank, s.file_extensions
  FROM scanned sc JOIN source_systems s ON s.system_code = sc.source_system
),
selected AS (
  SELECT *, substr(list_filter(file_extensions, lambda e: ends_with(file_name, e))[1], 2) AS extension
  FROM tree
  WHERE NOT starts_with(file_name, '~$')
    AND len(list_filter(file_extensions, lambda e: ends_with(file_name, e))) > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY file_path) - 1 AS replaced
  FROM selected
),
current_files AS (
  SELECT * EXCLUDE (rn), headers IS NOT NULL AS readable FROM ranked WHERE rn = 1
),
positions AS (
  SELECT file_id, file_path, source_system, col_no, headers[col_no] AS header,
         lower({_strip('headers[col_no]')}) AS normalized
  FROM (SELECT *, unnest(range(1, len(headers) + 1)) AS col_no FROM current_files WHERE readable)
),
matched AS (
  SELECT p.*, h.map_order, h.source_header, h.target_column, h.not_empty
  FROM positions p JOIN spec h ON h.system_code = p.source_system AND h.normalized = p.normalized
),
mapped AS (
  SELECT * FROM matched
  QUALIFY row_number() OVER (PARTITION BY file_id, map_order ORDER BY col_no) = 1
),
target_pos AS (
  SELECT file_id,
         arg_min(col_no, map_order) FILTER (WHERE target_column = 'Date Post') AS pos_date_post,
         arg_min(col_no, map_order) FILTER (WHERE target_column = 'Month') AS pos_month,
         {", ".join(f"arg_min(col_no, map_order) FILTER (WHERE target_column = '{t}') AS pos_{c}" for t, c in _MEASURES)},
         arg_min(col_no, map_order) FILTER (WHERE target_column = 'DBPracticeName') AS pos_provider
  FROM mapped GROUP BY file_id
),
layout AS (
  SELECT c.file_id, c.file_path, c.source_system, c.practice, s.period_column, s.period_format,
         tp.* EXCLUDE (file_id),
         CASE s.period_column WHEN 'Date Post' THEN tp.pos_date_post WHEN 'Month' THEN tp.pos_month END AS pos_period
  FROM current_files c JOIN systems s ON s.system_code = c.source_system
  LEFT JOIN target_pos tp ON tp.file_id = c.file_id
  WHERE c.readable
),
ne_checks AS (
  SELECT c.file_id, h.map_order, m.col_no
  FROM current_files c JOIN spec h ON h.system_code = c.source_system AND h.not_empty
  LEFT JOIN mapped m ON m.file_id = c.file_id AND m.map_order = h.map_order
  WHERE c.readable
),
sheet_rows AS (
  SELECT DISTINCT file_id, row_no, cells FROM export_rows WHERE sheet_no = 1
),
raw_detail AS (
  SELECT r.file_id, r.row_no, l.source_system, l.practice, l.file_path, l.period_column,
         l.period_format, r.cells[l.pos_period] AS raw_period,
         {", ".join(f"r.cells[l.pos_{c}] AS raw_{c}" for _, c in _MEASURES)},
         r.cells[l.pos_provider] AS DBPracticeName,
         NOT EXISTS (SELECT 1 FROM ne_checks n WHERE n.file_id = r.file_id
                     AND (n.col_no IS NULL OR {_blank('r.cells[n.col_no]')})) AS keep
  FROM sheet_rows r JOIN layout l ON l.file_id = r.file_id
),
dated_detail AS (
  SELECT *, {_period_date_sql("CASE WHEN period_column = 'Month' THEN replace(" + _strip('raw_period') + ", '_', '-') ELSE " + _strip('raw_period') + " END")} AS period_date
  FROM raw_detail WHERE keep
),
detail AS (
  SELECT file_id, row_no, source_system, practice, {_label_sql('period_date', 'period_format')} AS period,
         {", ".join(f"CAST({_amount_sql('raw_' + c)} AS DECIMAL(38,4)) AS {c}" for _, c in _MEASURES)},
         DBPracticeName, file_path, period_date, raw_period, period_column
  FROM dated_detail
),
grouped AS (
  SELECT source_system, practice, period,
         {", ".join(f"sum({c}) AS {c}" for _, c in _MEASURES)},
         first(DBPracticeName ORDER BY file_path, row_no) FILTER (WHERE DBPracticeName IS NOT NULL) AS first_provider,
         min(period_date) AS period_date
  FROM detail WHERE period IS NOT NULL
  GROUP BY source_system, practice, period
),
summary AS (
  SELECT g.source_system, g.practice, g.period,
         {", ".join(f"CAST(CASE WHEN list_contains(s.targets, '{t}') THEN coalesce(g.{c}, 0) END AS DECIMAL(38,4)) AS {c}" for t, c in _MEASURES)},
         CASE WHEN NOT s.has_agg THEN g.first_provider END AS DBPracticeName,
         g.period_date, s.config_rank
  FROM grouped g JOIN systems s ON s.system_code = g.source_system
),
keyed AS (
  SELECT sm.*, sm.practice || '_' || sm.period AS Concat_Key
  FROM summary sm JOIN systems_r s ON s.system_code = sm.source_system AND s.reconcilable
),
ledger AS (
  SELECT entry_id, matchkey AS Matchkey, engage_charges AS Engage_Charges,
         engage_payments AS Engage_Payments, engage_adjustments AS Engage_Adjustments
  FROM ledger_entries
)
"""

_PAIRS = (("MTDcharges", "Engage_Charges", "EngageDiffCharges"),
          ("MTDpayments", "Engage_Payments", "EngageDiffPayments"),
          ("EngageAdjustments", "Engage_Adjustments", "EngageDiffAdjustments"))


def _perc(diff: str, src: str, strict: bool) -> str:
    null_value = "NULL" if strict else "0.0"
    divisor = f"abs(CAST({src} AS DOUBLE))" if strict else f"CAST({src} AS DOUBLE)"
    return (f"CASE WHEN {diff} IS NULL THEN {null_value} WHEN {diff} = 0 THEN 0.0 "
            f"WHEN {src} = 0 THEN CAST('inf' AS DOUBLE) "
            f"ELSE round(abs(CAST({diff} AS DOUBLE)) / {divisor} * 100, 10) END")


def tolerance_report_cte(threshold: float = 25.0, strict: bool = False, name: str = "report") -> str:
    """A CTE (to append after the base CTEs) with the wide tolerance report."""
    diffs = ", ".join(f"CAST(k.{s} - l.{lg} AS DECIMAL(38,4)) AS {d}" for s, lg, d in _PAIRS)
    percs = ", ".join(f"{_perc(d, s, strict)} AS {d}_Perc" for s, _, d in _PAIRS)
    verdict = " AND ".join(f"{d}_Perc <= {threshold}" for _, _, d in _PAIRS)
    return f""",
{name}_joined AS (
  SELECT k.*, l.entry_id, l.Engage_Charges, l.Engage_Payments, l.Engage_Adjustments,
         l.entry_id IS NOT NULL AS has_ledger_row, {diffs}
  FROM keyed k LEFT JOIN ledger l ON l.Matchkey = k.Concat_Key
),
{name}_perc AS (SELECT *, {percs} FROM {name}_joined),
{name} AS (
  SELECT source_system, practice, period, MTDcharges, MTDpayments, EngageAdjustments,
         Concat_Key, entry_id, Engage_Charges, Engage_Payments, Engage_Adjustments,
         EngageDiffCharges, EngageDiffPayments, EngageDiffAdjustments,
         EngageDiffCharges_Perc, EngageDiffPayments_Perc, EngageDiffAdjustments_Perc,
         CASE WHEN coalesce({verdict}, false) THEN 'Match' ELSE 'Mismatch' END AS Match_Status,
         '' AS Comment, has_ledger_row, config_rank, period_date
  FROM {name}_perc
)"""


EXACT_REPORT_CTE = """,
exact AS (
  SELECT k.source_system, l.entry_id, k.Concat_Key, k.MTDcharges, k.MTDpayments,
         l.Engage_Charges, l.Engage_Payments, k.EngageAdjustments, l.Engage_Adjustments,
         CAST(k.MTDcharges - l.Engage_Charges AS DECIMAL(38,4)) AS EngageDiffCharges,
         CAST(k.MTDpayments - l.Engage_Payments AS DECIMAL(38,4)) AS EngageDiffPayments,
         CAST(k.EngageAdjustments - l.Engage_Adjustments AS DECIMAL(38,4)) AS EngageDiffAdjustments
  FROM keyed k JOIN ledger l ON l.Matchkey = k.Concat_Key
),
exact_report AS (
  SELECT *, CASE WHEN coalesce(EngageDiffCharges = 0 AND EngageDiffPayments = 0
                               AND EngageDiffAdjustments = 0, false)
                 THEN 'Match' ELSE 'Mismatch' END AS Match_Status
  FROM exact
)"""

_DETAIL_COLS = ("file_id, row_no, source_system, practice, period, MTDcharges, MTDpayments, "
                "EngageAdjustments, Charge, Total_Payment, Adjustment, DBPracticeName")
_SUMMARY_COLS = ("source_system, practice, period, MTDcharges, MTDpayments, EngageAdjustments, "
                 "Charge, Total_Payment, Adjustment, DBPracticeName")
_WIDE_COLS = ("source_system, practice, period, MTDcharges, MTDpayments, EngageAdjustments, "
              "Concat_Key, entry_id, Engage_Charges, Engage_Payments, Engage_Adjustments, "
              "EngageDiffCharges, EngageDiffPayments, EngageDiffAdjustments, "
              "EngageDiffCharges_Perc, EngageDiffPayments_Perc, EngageDiffAdjustments_Perc, "
              "Match_Status, Comment, has_ledger_row")

STANDARDIZED_DETAIL_ROWS_SQL = BILLING_BASE_CTES + f"SELECT {_DETAIL_COLS} FROM detail"

STANDARDIZED_SUMMARY_SQL = BILLING_BASE_CTES + f"SELECT {_SUMMARY_COLS} FROM summary"

EXACT_RECONCILIATION_SQL = (BILLING_BASE_CTES + EXACT_REPORT_CTE
                            + " SELECT * FROM exact_report")

TOLERANCE_RECONCILIATION_SQL = (BILLING_BASE_CTES + tolerance_report_cte()
                                + f" SELECT {_WIDE_COLS} FROM report")

STRICT_RECONCILIATION_SQL = (BILLING_BASE_CTES + tolerance_report_cte(strict=True)
                             + f" SELECT {_WIDE_COLS} FROM report")

SOURCE_TREE_SQL = BILLING_BASE_CTES + """
SELECT file_path, source_system, practice, file_name, count(DISTINCT file_id) AS deliveries
FROM tree GROUP BY file_path, source_system, practice, file_name"""

SELECTED_FILES_SQL = BILLING_BASE_CTES + """
SELECT DISTINCT file_path, source_system, practice, file_name, extension FROM selected"""

LATEST_FILE_VERSIONS_SQL = BILLING_BASE_CTES + """
SELECT file_path, file_id, modified_at, readable, replaced FROM current_files"""

QUARANTINED_FILES_SQL = BILLING_BASE_CTES + """
SELECT file_id, file_path, source_system, practice, size_bytes, lead_bytes
FROM current_files WHERE NOT readable"""

NORMALIZED_HEADERS_SQL = BILLING_BASE_CTES + """
SELECT file_id, CAST(col_no AS INTEGER) AS col_no, header, normalized FROM positions"""

MAPPED_COLUMNS_SQL = BILLING_BASE_CTES + """
SELECT file_id, CAST(col_no AS INTEGER) AS col_no, header, target_column FROM mapped"""

HEADER_AUDIT_SQL = BILLING_BASE_CTES + """
SELECT c.file_id, c.file_path, c.headers AS detected_headers,
       coalesce((SELECT list(h.source_header ORDER BY h.map_order) FROM spec h
                 WHERE h.system_code = c.source_system
                   AND NOT EXISTS (SELECT 1 FROM mapped m WHERE m.file_id = c.file_id
                                   AND m.map_order = h.map_order)), []) AS missing_headers
FROM current_files c WHERE c.readable"""

HEADER_COLLISIONS_SQL = BILLING_BASE_CTES + """
SELECT * FROM (
  SELECT file_id, CAST(col_no AS INTEGER) AS col_no, header,
         CAST(min(col_no) OVER (PARTITION BY file_id, normalized) AS INTEGER) AS first_col_no
  FROM positions) WHERE col_no > first_col_no"""

LEDGER_SQL = BILLING_BASE_CTES + " SELECT * FROM ledger"

PERIOD_COLUMNS_SQL = BILLING_BASE_CTES + """
SELECT system_code AS source_system, period_column FROM systems"""

_REPORT = BILLING_BASE_CTES + tolerance_report_cte()

_MAX_PERC = "greatest(EngageDiffCharges_Perc, EngageDiffPayments_Perc, EngageDiffAdjustments_Perc)"

LEDGER_VALIDATION_SQL = BILLING_BASE_CTES + """
SELECT e.entry_id, e.matchkey,
       (SELECT count(*) FROM ledger_entries x WHERE x.matchkey IS NOT DISTINCT FROM e.matchkey) AS key_count,
       CAST((e.engage_charges IS NULL)::INT + (e.engage_payments IS NULL)::INT
            + (e.engage_adjustments IS NULL)::INT AS INTEGER) AS blank_measures,
       (SELECT count(*) FROM keyed k WHERE k.Concat_Key = e.matchkey) AS summary_rows
FROM ledger_entries e"""

LEDGER_ONLY_KEYS_SQL = BILLING_BASE_CTES + """
SELECT entry_id, matchkey, engage_charges, engage_payments, engage_adjustments
FROM ledger_entries e
WHERE e.matchkey IS NULL OR NOT EXISTS (SELECT 1 FROM keyed k WHERE k.Concat_Key = e.matchkey)"""

DUPLICATE_LEDGER_KEYS_SQL = """
SELECT matchkey, count(*) AS n_rows, list(entry_id ORDER BY entry_id) AS entry_ids,
       count(DISTINCT (engage_charges, engage_payments, engage_adjustments)) = 1 AS same_amounts
FROM ledger_entries WHERE matchkey IS NOT NULL
GROUP BY matchkey HAVING count(*) >= 2"""

LATEST_LEDGER_LINES_SQL = """
SELECT matchkey, entry_id, engage_charges, engage_payments, engage_adjustments, loaded_at, n_loads
FROM (SELECT *, row_number() OVER (PARTITION BY matchkey ORDER BY loaded_at DESC, entry_id DESC) AS rn,
             count(*) OVER (PARTITION BY matchkey) AS n_loads
      FROM ledger_entries WHERE matchkey IS NOT NULL) WHERE rn = 1"""

NEAR_MISS_KEYS_SQL = BILLING_BASE_CTES + """
SELECT k.source_system, k.Concat_Key, e.entry_id, e.matchkey
FROM keyed k JOIN ledger_entries e
  ON lower(regexp_replace(k.Concat_Key, '\\s+', '', 'g')) = lower(regexp_replace(e.matchkey, '\\s+', '', 'g'))
WHERE k.Concat_Key <> e.matchkey"""

VERDICT_COUNTS_SQL = _REPORT + """
SELECT source_system, period, count(*) AS rows,
       count(*) FILTER (WHERE Match_Status = 'Match') AS matches,
       count(*) FILTER (WHERE Match_Status = 'Mismatch') AS mismatches,
       count(*) FILTER (WHERE NOT has_ledger_row) AS no_ledger,
       count(*) FILTER (WHERE isinf(EngageDiffCharges_Perc) OR isinf(EngageDiffPayments_Perc)
                        OR isinf(EngageDiffAdjustments_Perc)) AS infinite
FROM report GROUP BY source_system, period"""

TOP_VARIANCES_SQL = _REPORT + """
SELECT * FROM (
  SELECT source_system,
         CAST(row_number() OVER (PARTITION BY source_system
              ORDER BY abs(EngageDiffCharges) DESC, practice, period, entry_id NULLS FIRST) AS INTEGER) AS rank,
         practice, period, entry_id, EngageDiffCharges
  FROM report WHERE EngageDiffCharges IS NOT NULL) WHERE rank <= 20"""

PRACTICE_IN_MANY_SYSTEMS_SQL = BILLING_BASE_CTES + """
SELECT practice, period, list(source_system ORDER BY config_rank) AS systems,
       CAST(sum(MTDcharges) AS DECIMAL(38,4)) AS charges_sum
FROM keyed GROUP BY practice, period HAVING count(*) >= 2"""

THRESHOLD_SWEEP_SQL = _REPORT + f"""
SELECT t.threshold, count(*) FILTER (WHERE {_MAX_PERC} <= t.threshold) AS matches,
       count(*) FILTER (WHERE NOT ({_MAX_PERC} <= t.threshold)) AS mismatches
FROM report, (SELECT unnest([0.0, 5.0, 10.0, 25.0, 50.0, 100.0]) AS threshold) t
GROUP BY t.threshold"""

MISSING_EXPORT_MONTHS_SQL = BILLING_BASE_CTES + f"""
, grid AS (
  SELECT DISTINCT k.source_system, k.practice, {_label_sql('m.d', 's.period_format')} AS period
  FROM keyed k JOIN systems s ON s.system_code = k.source_system,
       (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS d) m
)
SELECT g.source_system, g.practice, g.period FROM grid g
WHERE EXISTS (SELECT 1 FROM ledger_entries e WHERE e.matchkey = g.practice || '_' || g.period)
  AND NOT EXISTS (SELECT 1 FROM keyed k WHERE k.source_system = g.source_system
                  AND k.practice = g.practice AND k.period = g.period)"""

CUMULATIVE_VARIANCE_SQL = BILLING_BASE_CTES + """
, diffs AS (
  SELECT k.source_system, k.practice, k.period, k.period_date,
         CAST(k.MTDcharges - coalesce((SELECT sum(coalesce(l.Engage_Charges, 0)) FROM ledger l
                                       WHERE l.Matchkey = k.Concat_Key), 0) AS DECIMAL(38,4)) AS month_diff
  FROM keyed k
)
SELECT source_system, practice, period, month_diff,
       CAST(sum(month_diff) OVER (PARTITION BY source_system, practice
            ORDER BY date_trunc('month', period_date), period
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS cum_diff
FROM diffs"""

SYSTEM_TOTALS_SQL = BILLING_BASE_CTES + """
SELECT source_system, period, count(*) AS practices,
       CAST(sum(MTDcharges) AS DECIMAL(38,4)) AS MTDcharges,
       CAST(sum(MTDpayments) AS DECIMAL(38,4)) AS MTDpayments,
       CAST(sum(EngageAdjustments) AS DECIMAL(38,4)) AS EngageAdjustments
FROM summary GROUP BY source_system, period"""

PRACTICE_PERIOD_COVERAGE_SQL = _REPORT + """
SELECT source_system, practice, count(DISTINCT period) AS periods,
       count(DISTINCT period) FILTER (WHERE has_ledger_row) AS matched_periods,
       arg_min(period, (date_trunc('month', period_date), period)) AS first_period,
       arg_max(period, (date_trunc('month', period_date), period)) AS last_period
FROM report GROUP BY source_system, practice"""

STRICT_VS_DEFAULT_SQL = (BILLING_BASE_CTES + tolerance_report_cte() + tolerance_report_cte(strict=True, name="strict")
                         + """
SELECT d.source_system, d.practice, d.period, d.entry_id,
       CASE WHEN NOT d.has_ledger_row THEN 'no_ledger_row'
            WHEN d.Engage_Charges IS NULL OR d.Engage_Payments IS NULL OR d.Engage_Adjustments IS NULL
            THEN 'blank_ledger_value' ELSE 'negative_total' END AS reason
FROM report d JOIN strict s ON s.source_system = d.source_system AND s.practice = d.practice
     AND s.period = d.period AND s.entry_id IS NOT DISTINCT FROM d.entry_id
WHERE d.Match_Status = 'Match' AND s.Match_Status = 'Mismatch'""")

EXACT_VS_TOLERANCE_SQL = BILLING_BASE_CTES + EXACT_REPORT_CTE + tolerance_report_cte() + f"""
SELECT x.source_system, x.Concat_Key, x.entry_id, {_MAX_PERC} AS max_perc
FROM exact_report x JOIN report r ON r.source_system = x.source_system
     AND r.Concat_Key = x.Concat_Key AND r.entry_id = x.entry_id
WHERE x.Match_Status = 'Mismatch' AND r.Match_Status = 'Match'"""

PROVIDER_TOTALS_SQL = BILLING_BASE_CTES + f"""
SELECT d.source_system, d.practice, d.period, {_strip('d.DBPracticeName')} AS provider,
       count(*) AS rows, CAST(coalesce(sum(d.MTDcharges), 0) AS DECIMAL(38,4)) AS MTDcharges
FROM detail d JOIN systems s ON s.system_code = d.source_system
WHERE d.period IS NOT NULL AND list_contains(s.targets, 'DBPracticeName')
GROUP BY ALL"""

MONTH_OVER_MONTH_SQL = BILLING_BASE_CTES + """
SELECT a.source_system, a.practice, a.period, a.MTDcharges, b.MTDcharges AS prev_charges,
       CAST(a.MTDcharges - b.MTDcharges AS DECIMAL(38,4)) AS change
FROM summary a LEFT JOIN summary b ON b.source_system = a.source_system AND b.practice = a.practice
     AND date_trunc('month', b.period_date) = date_trunc('month', a.period_date) - INTERVAL 1 MONTH
     AND b.MTDcharges IS NOT NULL
WHERE a.MTDcharges IS NOT NULL"""

MISMATCH_STREAKS_SQL = _REPORT + """
, failing AS (
  SELECT source_system, practice, period, date_trunc('month', min(period_date)) AS m
  FROM report GROUP BY source_system, practice, period
  HAVING bool_or(Match_Status = 'Mismatch')
),
islands AS (
  SELECT *, (year(m) * 12 + month(m)) - row_number() OVER (PARTITION BY source_system, practice ORDER BY m) AS grp
  FROM failing
),
runs AS (
  SELECT source_system, practice, grp, count(*) AS length, min(m) AS start_m, arg_min(period, m) AS start
  FROM islands GROUP BY ALL
)
SELECT source_system, practice, CAST(max(length) AS INTEGER) AS longest_streak,
       arg_min(start, (-length, start_m)) AS streak_start
FROM runs GROUP BY source_system, practice"""

UNRECONCILED_PRACTICES_SQL = _REPORT + """
SELECT source_system, practice, count(DISTINCT period) AS periods
FROM report GROUP BY source_system, practice HAVING NOT bool_or(has_ledger_row)"""

SUMMARY_VS_LEDGER_SQL = _REPORT + """
SELECT source_system, count(*) AS rows,
       CAST(coalesce(sum(MTDcharges) FILTER (WHERE has_ledger_row), 0) AS DECIMAL(38,4)) AS summary_charges,
       CAST(coalesce(sum(coalesce(Engage_Charges, 0)) FILTER (WHERE has_ledger_row), 0) AS DECIMAL(38,4)) AS ledger_charges,
       CAST(coalesce(sum(MTDcharges) FILTER (WHERE has_ledger_row), 0)
            - coalesce(sum(coalesce(Engage_Charges, 0)) FILTER (WHERE has_ledger_row), 0) AS DECIMAL(38,4)) AS net_diff
FROM report GROUP BY source_system"""

ORDERED_REPORT_SQL = _REPORT + """
SELECT row_number() OVER (ORDER BY config_rank, practice, period, entry_id NULLS FIRST) AS ordinal,
       source_system, practice, period, entry_id
FROM report"""

LATE_DELIVERIES_SQL = BILLING_BASE_CTES + """
SELECT * FROM (
  SELECT c.file_id, c.file_path, c.modified_at, strftime(min(d.period_date), '%Y-%m') AS earliest_period,
         CAST((year(c.modified_at) * 12 + month(c.modified_at))
              - (year(min(d.period_date)) * 12 + month(min(d.period_date))) AS INTEGER) AS lag_months
  FROM current_files c JOIN detail d ON d.file_id = c.file_id
  WHERE d.period IS NOT NULL GROUP BY c.file_id, c.file_path, c.modified_at)
WHERE lag_months >= 2"""

REVIEW_OUTCOME_RATES_SQL = """
SELECT cause, count(*) AS reviews, count(DISTINCT matchkey) AS keys,
       count(*) / (SELECT count(*) FROM review_notes) AS share, count(note) AS with_note
FROM review_notes GROUP BY cause"""

REVIEW_BACKLOG_SQL = _REPORT + f"""
SELECT row_number() OVER (ORDER BY {_MAX_PERC} DESC, source_system, Concat_Key, entry_id NULLS FIRST) AS rank,
       source_system, Concat_Key, entry_id, {_MAX_PERC} AS max_perc
FROM report r WHERE Match_Status = 'Mismatch'
  AND NOT EXISTS (SELECT 1 FROM review_notes n WHERE n.matchkey = r.Concat_Key)"""

RESTATED_FILES_SQL = BILLING_BASE_CTES + """
, deliveries AS (
  SELECT DISTINCT file_path, file_id, modified_at FROM selected
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM deliveries
),
row_counts AS (SELECT file_id, count(*) AS n FROM sheet_rows GROUP BY file_id)
SELECT a.file_path, a.file_id, a.modified_at, coalesce(ra.n, 0) AS rows,
       b.file_id AS prev_file_id, b.modified_at AS prev_modified_at, coalesce(rb.n, 0) AS prev_rows
FROM ordered a JOIN ordered b ON b.file_path = a.file_path AND b.rn = 2
LEFT JOIN row_counts ra ON ra.file_id = a.file_id LEFT JOIN row_counts rb ON rb.file_id = b.file_id
WHERE a.rn = 1"""

SPEC_PROBLEMS_SQL = BILLING_BASE_CTES + """
, problems AS (
  SELECT system_code, 'no_files' AS problem FROM systems s
  WHERE NOT EXISTS (SELECT 1 FROM selected f WHERE f.source_system = s.system_code)
  UNION ALL SELECT system_code, 'no_period' FROM systems WHERE period_column IS NULL
  UNION ALL SELECT system_code, 'measures_unmapped' FROM systems
  WHERE NOT (list_contains(targets, 'MTDcharges') AND list_contains(targets, 'MTDpayments')
             AND list_contains(targets, 'EngageAdjustments'))
  UNION ALL SELECT DISTINCT h.system_code, 'unknown_aggregate' FROM header_maps h
  JOIN source_systems s USING (system_code)
  WHERE h.aggregate IS NOT NULL AND h.aggregate NOT IN ('sum', 'prod', 'mean', 'median', 'min', 'max',
        'count', 'size', 'nunique', 'std', 'var', 'first', 'last')
  UNION ALL SELECT system_code, 'bad_period_format' FROM systems
  WHERE regexp_matches(period_format, '%([^YymdBb]|$)')
)
SELECT * FROM problems"""

FILE_AUDIT_SQL = BILLING_BASE_CTES + f"""
, all_rows AS (
  SELECT r.file_id, r.row_no,
         {" + ".join(f"CASE WHEN l.pos_{c} IS NOT NULL AND NOT {_blank(f'r.cells[l.pos_{c}]')} AND {_amount_sql(f'r.cells[l.pos_{c}]')} IS NULL THEN 1 ELSE 0 END" for _, c in _MEASURES)} AS bad,
         {_label_sql(_period_date_sql("CASE WHEN l.period_column = 'Month' THEN replace(" + _strip('r.cells[l.pos_period]') + ", '_', '-') ELSE " + _strip('r.cells[l.pos_period]') + " END"), 'l.period_format')} IS NULL AS no_period
  FROM sheet_rows r JOIN layout l ON l.file_id = r.file_id
),
quality AS (
  SELECT file_id, count(*) AS rows_read, count(*) FILTER (WHERE no_period) AS bad_periods,
         sum(bad) AS bad_amounts FROM all_rows GROUP BY file_id
),
missing AS (
  SELECT c.file_id, coalesce((SELECT list(h.source_header ORDER BY h.map_order) FROM spec h
                 WHERE h.system_code = c.source_system
                   AND NOT EXISTS (SELECT 1 FROM mapped m WHERE m.file_id = c.file_id
                                   AND m.map_order = h.map_order)), []) AS missing_headers
  FROM current_files c WHERE c.readable
),
file_audit AS (
  SELECT c.file_id, c.file_path, c.source_system, c.practice,
         CASE WHEN c.readable THEN 'read' ELSE 'quarantined' END AS status,
         coalesce(q.rows_read, 0) AS rows_read, m.missing_headers,
         coalesce(q.bad_periods, 0) AS bad_periods, CAST(coalesce(q.bad_amounts, 0) AS BIGINT) AS bad_amounts,
         c.replaced
  FROM current_files c LEFT JOIN quality q USING (file_id) LEFT JOIN missing m USING (file_id)
)
"""

FILE_AUDIT_REPORT_SQL = FILE_AUDIT_SQL + """
SELECT file_id, file_path, source_system, practice, status, rows_read, missing_headers,
       bad_periods, bad_amounts FROM file_audit"""

DATA_QUALITY_SQL = FILE_AUDIT_SQL + """
SELECT s.system_code AS source_system,
       count(a.file_id) FILTER (WHERE a.status = 'read') AS files_read,
       count(a.file_id) FILTER (WHERE a.status = 'quarantined') AS files_quarantined,
       CAST(coalesce(sum(a.rows_read), 0) AS BIGINT) AS rows_read,
       CAST(coalesce(sum(a.bad_periods), 0) AS BIGINT) AS rows_no_period,
       CAST(coalesce(sum(a.bad_amounts), 0) AS BIGINT) AS bad_amounts,
       CAST(coalesce(sum(a.replaced), 0) AS BIGINT) AS replaced_deliveries
FROM source_systems s LEFT JOIN file_audit a ON a.source_system = s.system_code
GROUP BY s.system_code"""

PARSED_AMOUNTS_SQL = BILLING_BASE_CTES + f"""
SELECT DISTINCT raw, {_amount_sql('raw')} AS value FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT r.cells[l.pos_{c}] AS raw FROM sheet_rows r JOIN layout l ON l.file_id = r.file_id "
    f"WHERE l.pos_{c} IS NOT NULL" for _, c in _MEASURES) + ")"

PERIOD_LABELS_SQL = BILLING_BASE_CTES + f"""
SELECT DISTINCT l.source_system, r.cells[l.pos_period] AS raw,
       {_label_sql(_period_date_sql("CASE WHEN l.period_column = 'Month' THEN replace(" + _strip('r.cells[l.pos_period]') + ", '_', '-') ELSE " + _strip('r.cells[l.pos_period]') + " END"), 'l.period_format')} AS label
FROM sheet_rows r JOIN layout l ON l.file_id = r.file_id"""

NOT_EMPTY_COUNTS_SQL = BILLING_BASE_CTES + f"""
, ne_systems AS (SELECT DISTINCT system_code FROM spec WHERE not_empty),
row_flags AS (
  SELECT l.source_system, r.file_id, r.row_no,
         EXISTS (SELECT 1 FROM ne_checks n WHERE n.file_id = r.file_id
                 AND (n.col_no IS NULL OR {_blank('r.cells[n.col_no]')})) AS dropped
  FROM sheet_rows r JOIN layout l ON l.file_id = r.file_id
)
SELECT s.system_code AS source_system, count(f.file_id) AS rows_in,
       count(f.file_id) FILTER (WHERE f.dropped) AS rows_dropped
FROM ne_systems s LEFT JOIN row_flags f ON f.source_system = s.system_code
GROUP BY s.system_code"""

NAMED_AGGREGATES_SQL = BILLING_BASE_CTES + """
SELECT d.source_system, d.practice, d.period, count(*) AS n_rows, count(d.MTDcharges) AS n_values,
       count(DISTINCT d.MTDcharges) AS n_distinct, CAST(avg(d.MTDcharges) AS DOUBLE) AS mean,
       CAST(median(d.MTDcharges) AS DOUBLE) AS median, min(d.MTDcharges) AS min, max(d.MTDcharges) AS max,
       stddev_samp(CAST(d.MTDcharges AS DOUBLE)) AS std, var_samp(CAST(d.MTDcharges AS DOUBLE)) AS var,
       arg_min(d.MTDcharges, (d.file_path, d.row_no)) FILTER (WHERE d.MTDcharges IS NOT NULL) AS first,
       arg_max(d.MTDcharges, (d.file_path, d.row_no)) FILTER (WHERE d.MTDcharges IS NOT NULL) AS last
FROM detail d JOIN systems s ON s.system_code = d.source_system
WHERE d.period IS NOT NULL AND list_contains(s.targets, 'MTDcharges')
GROUP BY d.source_system, d.practice, d.period"""

QUARANTINE_ALERTS_SQL = BILLING_BASE_CTES + """
SELECT DISTINCT file_id, file_path, modified_at FROM selected WHERE headers IS NULL"""


def _cells_sql(extensions: tuple[str, ...]) -> str:
    exts = ", ".join(f"'{e}'" for e in extensions)
    return BILLING_BASE_CTES + f"""
, firsts AS (
  SELECT file_id, list(col_no ORDER BY col_no) AS used, list(normalized ORDER BY col_no) AS keys
  FROM (SELECT p.* FROM positions p JOIN current_files c USING (file_id)
        WHERE c.extension IN ({exts})
        QUALIFY row_number() OVER (PARTITION BY p.file_id, p.normalized ORDER BY p.col_no) = 1)
  GROUP BY file_id
)
SELECT r.file_id, r.row_no,
       map_from_entries(list_transform(list_zip(f.keys, f.used), lambda e: struct_pack(k := e[1], v := r.cells[e[2]]))) AS cells
FROM sheet_rows r JOIN firsts f USING (file_id)"""


WORKBOOK_CELLS_SQL = _cells_sql(("xlsx",))

DELIMITED_CELLS_SQL = _cells_sql(("csv", "tsv"))


def _form_sql(raw: str, t: str) -> str:
    """DuckDB expression: the name of the first shape under which ``t`` is a valid date."""
    names = ("Y-M-D", "Y-M-D H:mm:ss", "Y-M", "M/D/Y", "M/D/Y H:mm", "MonthName-Y", "Mon-Y",
             "MonthName Y", "Mon Y", "M-Y")
    whens = [f"WHEN {raw} IS NULL OR {t} = '' THEN 'blank'"]
    for name, expr in zip(names, _period_form_dates_sql(t)):
        whens.append(f"WHEN ({expr}) IS NOT NULL THEN '{name}'")
    return "CASE " + " ".join(whens) + " ELSE 'unreadable' END"


_PERIOD_TEXT = ("CASE WHEN l.period_column = 'Month' THEN replace(" + _strip('r.cells[l.pos_period]')
                + ", '_', '-') ELSE " + _strip('r.cells[l.pos_period]') + " END")

PERIOD_FORMS_SQL = BILLING_BASE_CTES + f"""
SELECT source_system, form, count(*) AS rows FROM (
  SELECT l.source_system, {_form_sql('r.cells[l.pos_period]', _PERIOD_TEXT)} AS form
  FROM sheet_rows r JOIN layout l ON l.file_id = r.file_id)
GROUP BY source_system, form"""

EXACT_DISTINCT_PRACTICES_SQL = BILLING_BASE_CTES + """
SELECT source_system, period, count(DISTINCT practice) AS practices
FROM detail WHERE period IS NOT NULL GROUP BY source_system, period"""

EXACT_PRACTICE_ROWS_SQL = BILLING_BASE_CTES + """
SELECT practice, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM detail GROUP BY practice"""

LEDGER_HISTORY_SQL = """
SELECT line_id, matchkey, loaded_at, row_number() OVER w AS load_no, engage_charges, engage_payments, engage_adjustments,
       lag(line_id) OVER w AS prev_line_id, lag(engage_charges) OVER w AS prev_charges,
       lag(engage_payments) OVER w AS prev_payments, lag(engage_adjustments) OVER w AS prev_adjustments,
       CASE WHEN row_number() OVER w > 1 THEN
            (engage_charges, engage_payments, engage_adjustments) IS DISTINCT FROM
            (lag(engage_charges) OVER w, lag(engage_payments) OVER w, lag(engage_adjustments) OVER w) END AS restated,
       lead(loaded_at) OVER w AS replaced_at
FROM ledger_loads WHERE matchkey IS NOT NULL
WINDOW w AS (PARTITION BY matchkey ORDER BY loaded_at, line_id)"""

MISMATCHED_SOURCE_ROWS_SQL = f"""
SELECT d.source_system, d.practice, d.period, d.file_id, d.row_no, d.file_path, d.MTDcharges, d.MTDpayments,
       d.EngageAdjustments, c.cells
FROM ({BILLING_BASE_CTES} SELECT * FROM detail) d
JOIN ({_cells_sql(("xlsx", "xls", "csv", "tsv"))}) c USING (file_id, row_no)
WHERE (d.source_system, d.practice, d.period) IN (
  SELECT (source_system, practice, period) FROM ({TOLERANCE_RECONCILIATION_SQL}) WHERE Match_Status = 'Mismatch')"""


def _named_sql(column: str, target: str, **by_system: str) -> str:
    cases = "".join(f" WHEN '{system}' THEN CAST({sql} AS DOUBLE)" for system, sql in by_system.items())
    total = f"CAST(coalesce(sum({column}), 0) AS DOUBLE)"
    chosen = f"CASE d.source_system{cases} ELSE {total} END" if cases else total
    return f"CASE WHEN list_contains(any_value(s.targets), '{target}') THEN {chosen} END AS {column}"


NAMED_SUMMARY_SQL = BILLING_BASE_CTES + f"""
SELECT d.source_system, d.practice, d.period,
  {_named_sql("MTDcharges", "MTDcharges", sys_a="avg(MTDcharges)", sys_b="max(MTDcharges)", sys_c="count(MTDcharges)")},
  {_named_sql("MTDpayments", "MTDpayments", sys_a="median(MTDpayments)", sys_b="min(MTDpayments)",
              sys_c="arg_min(MTDpayments, (file_path, row_no)) FILTER (WHERE MTDpayments IS NOT NULL)")},
  {_named_sql("EngageAdjustments", "EngageAdjustments", sys_a="count(DISTINCT EngageAdjustments)",
              sys_b="stddev_samp(CAST(EngageAdjustments AS DOUBLE))",
              sys_c="arg_max(EngageAdjustments, (file_path, row_no)) FILTER (WHERE EngageAdjustments IS NOT NULL)")},
  {_named_sql("Charge", "Charge", sys_d="count(*)")},
  {_named_sql("Total_Payment", "Total Payment", sys_d="var_samp(CAST(Total_Payment AS DOUBLE))")},
  {_named_sql("Adjustment", "Adjustment", sys_d="coalesce(product(CAST(Adjustment AS DOUBLE)), 1)")}
FROM detail d JOIN systems s ON s.system_code = d.source_system
WHERE d.period IS NOT NULL GROUP BY d.source_system, d.practice, d.period"""
