"""DuckDB SQL stating what each named job returns, written independently of the Spark plans.

Each constant is one query over the input tables registered as views under
their names (order_dump, creator_lookup, physician_lookup, cancelled_patients,
rule_lists). The tests run them in DuckDB and compare the rows and column
types with the Spark jobs, for the default period (December 2025, cutoff
9 December, run date 15 December).
"""

from __future__ import annotations

from labrev.config import NA_TOKENS

_DUMP_TEXT_COLUMNS = (
    "order_number", "patient_name", "physician_name", "facility", "country", "created_by",
    "payment_status", "sample_category", "order_type", "accession_status", "order_created_date",
    "accession_timestamp", "collection_timestamp", "test_ordered",
)
_DUMP_EXTRA_COLUMNS = ("barcode", "sample_type", "patient_age", "patient_gender", "lab_site", "referral_code", "clinical_notes")
DUMP_COLUMNS = (*_DUMP_TEXT_COLUMNS, "amount", *_DUMP_EXTRA_COLUMNS)
_DUMP_LIST = ", ".join(DUMP_COLUMNS)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"

CUTOFF = "TIMESTAMP '2025-12-09 23:59:59'"
MONTH_START = "TIMESTAMP '2025-12-01 00:00:00'"
NEXT_MONTH = "TIMESTAMP '2026-01-01 00:00:00'"
YESTERDAY_END = "TIMESTAMP '2025-12-14 23:59:59'"


def _untoken(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _amount(c: str) -> str:
    text = f"replace({_strip(c)}, ',', '')"
    return (
        f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL "
        f"WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST({text} AS DECIMAL(18,2)) END"
    )


def _title(c: str) -> str:
    runs = f"regexp_extract_all({c}, '\\p{{L}}+|\\P{{L}}+')"
    word = "CASE WHEN regexp_full_match(w, '\\p{L}+') THEN upper(w[1]) || lower(w[2:]) ELSE w END"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"ELSE coalesce(list_aggr(list_transform({runs}, lambda w: {word}), 'string_agg', ''), '') END"
    )


def _parse(c: str) -> str:
    layout = (
        r"([0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})"
        r"( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
    )
    n = f"translate({c}, '/ :', '---')"

    def part(i: int) -> str:
        return f"TRY_CAST(nullif(split_part({n}, '-', {i}), '') AS INTEGER)"

    year_first = f"length(split_part({n}, '-', 1)) = 4"
    year = f"CASE WHEN {year_first} THEN {part(1)} ELSE {part(3)} END"
    day = f"CASE WHEN {year_first} THEN {part(3)} ELSE {part(1)} END"
    hms = ", ".join(f"coalesce({part(i)}, 0)" for i in (4, 5, 6))
    return f"CASE WHEN regexp_full_match({c}, '{layout}') THEN try(make_timestamp({year}, {part(2)}, {day}, {hms})) END"


def _rule(name: str) -> str:
    return f"(SELECT list_value FROM rule_lists WHERE list_name = '{name}' AND list_value IS NOT NULL)"


_INGEST = ",\n  ".join(
    [f"{_untoken(c)} AS {c}" for c in _DUMP_TEXT_COLUMNS]
    + [f"{_amount('amount')} AS amount"]
    + [f"{_untoken(c)} AS {c}" for c in _DUMP_EXTRA_COLUMNS]
)

_BUSINESS = f"""CASE
    WHEN country IN {_rule('intl_country')} THEN 'International'
    WHEN facility IN {_rule('non_service_facility')} THEN 'Non-Service'
    WHEN created_by IN {_rule('bot_account')} THEN 'Non-Service'
    WHEN payment_status = 'FOC' AND created_by IN {_rule('foc_user')} THEN 'Non-Service'
    WHEN payment_status = 'FOC' THEN 'Service FOC'
    WHEN contains(lower(sample_category), 'service') THEN 'Service'
    ELSE 'Non-Service' END"""

_PAYMENT = """CASE
    WHEN contains(order_type, 'Research') THEN 'Other'
    WHEN payment_status = 'FOC' THEN 'FOC'
    WHEN order_type = 'FOC' THEN 'FOC'
    WHEN order_type = 'Retail' THEN 'B2C'
    WHEN order_type = 'MOU' THEN 'B2B'
    ELSE '' END"""

# The shared prefix: ingest, classification, lookups, parsing, labels,
# cleaned rows, cohorts and audits, each as a named CTE.
BASE = f"""WITH
ing AS MATERIALIZED (SELECT
  {_INGEST}
  FROM order_dump),
cls AS (SELECT *, {_BUSINESS} AS business, {_PAYMENT} AS payment_type FROM ing),
cmap AS (SELECT email_id AS created_by, asm_name AS asm, region FROM creator_lookup
         QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY row_ord) = 1),
pmap AS (SELECT doctor_name AS physician_name, asm AS asm_fallback, region AS region_fallback FROM physician_lookup),
j1 AS (SELECT ing.*, cmap.asm, cmap.region FROM ing LEFT JOIN cmap ON ing.created_by IS NOT DISTINCT FROM cmap.created_by),
j2 AS (SELECT j1.*, pmap.asm_fallback, pmap.region_fallback FROM j1
       LEFT JOIN pmap ON j1.physician_name IS NOT DISTINCT FROM pmap.physician_name),
filled AS (SELECT {_DUMP_LIST}, coalesce(asm, asm_fallback) AS asm, coalesce(region, region_fallback) AS region FROM j2),
enr AS MATERIALIZED (SELECT {_DUMP_LIST}, {_BUSINESS} AS business, {_PAYMENT} AS payment_type,
          c.asm, c.region,
          {_parse('order_created_date')} AS order_ts,
          {_parse('accession_timestamp')} AS accession_ts,
          {_parse('collection_timestamp')} AS collection_ts,
          {_title(_strip('accession_status'))} AS status_clean,
          {_title(_strip(_BUSINESS))} AS business_clean
        FROM (SELECT {_DUMP_LIST}, coalesce(j2.asm, j2.asm_fallback) AS asm, coalesce(j2.region, j2.region_fallback) AS region FROM j2) c),
cln AS MATERIALIZED (SELECT DISTINCT * FROM enr
        WHERE order_ts <= {CUTOFF} AND business_clean = 'Service' AND payment_type IN ('B2B', 'B2C', 'Other')),
acc AS MATERIALIZED (SELECT *, coalesce(accession_ts, order_ts) AS final_date FROM cln
        WHERE status_clean = 'Accessioned' AND order_ts BETWEEN {MONTH_START} AND {CUTOFF}),
ord AS MATERIALIZED (SELECT * FROM cln WHERE status_clean IN ('Ordered', 'Collected') AND order_ts BETWEEN {MONTH_START} AND {YESTERDAY_END}),
pc AS (SELECT * FROM cln WHERE status_clean = 'Problem Case' AND order_ts BETWEEN {MONTH_START} AND {CUTOFF}),
oh AS (SELECT * FROM cln WHERE status_clean = 'On-Hold' AND order_ts BETWEEN {MONTH_START} AND {CUTOFF}),
this_month AS (SELECT * FROM cln WHERE month(order_ts) = 12 AND year(order_ts) = 2025),
prev AS (SELECT * FROM cln WHERE month(order_ts) < 12 OR year(order_ts) < 2025),
common AS (SELECT patient_name FROM acc WHERE patient_name IS NOT NULL
           INTERSECT SELECT patient_name FROM ord WHERE patient_name IS NOT NULL),
matched AS (SELECT DISTINCT patient_name, test_ordered, amount
            FROM (SELECT patient_name, test_ordered, amount FROM acc UNION ALL SELECT patient_name, test_ordered, amount FROM ord) u
            WHERE patient_name IN (SELECT patient_name FROM common)),
dup_ord AS (SELECT DISTINCT patient_name, test_ordered, amount FROM ord
            WHERE patient_name IN (SELECT patient_name FROM ord WHERE patient_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
dup_acc AS (SELECT DISTINCT patient_name, test_ordered, amount FROM acc
            WHERE patient_name IN (SELECT patient_name FROM acc WHERE patient_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
canc AS (SELECT DISTINCT patient_name, amount FROM ord WHERE patient_name IN (SELECT patient_name FROM cancelled_patients)),
rep AS (SELECT DISTINCT patient_name, amount FROM prev p
        WHERE EXISTS (SELECT 1 FROM this_month t WHERE t.patient_name IS NOT DISTINCT FROM p.patient_name)),
rep_acc AS (SELECT DISTINCT patient_name, amount FROM acc a
            WHERE EXISTS (SELECT 1 FROM rep r WHERE r.patient_name IS NOT DISTINCT FROM a.patient_name)),
rep_ord AS (SELECT DISTINCT patient_name, amount FROM ord o
            WHERE EXISTS (SELECT 1 FROM rep r WHERE r.patient_name IS NOT DISTINCT FROM o.patient_name)),
summary AS (SELECT
    CAST((SELECT coalesce(sum(amount), 0) FROM acc) AS DECIMAL(28,2)) AS accessioned_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM ord) AS DECIMAL(28,2)) AS ordered_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM matched) AS DECIMAL(28,2)) AS matched_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM canc) AS DECIMAL(28,2)) AS cancelled_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM dup_ord) AS DECIMAL(28,2)) AS duplicate_total),
adjusted AS (SELECT *, CAST(matched_total + cancelled_total + duplicate_total AS DECIMAL(28,2)) AS deductions,
             CAST(ordered_total - (matched_total + cancelled_total + duplicate_total) AS DECIMAL(28,2)) AS adjusted_ordered_total
             FROM summary),
tagged AS (SELECT 'Accessioned' AS cohort, * EXCLUDE (final_date) FROM acc
           UNION ALL SELECT 'Ordered', * FROM ord
           UNION ALL SELECT 'Problem Case', * FROM pc
           UNION ALL SELECT 'On-Hold', * FROM oh)
"""

_CLN_COLS = f"{_DUMP_LIST}, business, payment_type, asm, region, order_ts, accession_ts, collection_ts, status_clean, business_clean"
_REPORT = "accession_status, order_number, patient_name, physician_name, facility, asm, test_ordered, amount, payment_type"


def _q(body: str) -> str:
    return BASE + body


INGEST_ORDER_DUMP_SQL = _q("SELECT * FROM ing")
CLASSIFY_BUSINESS_SQL = _q(f"SELECT *, {_BUSINESS} AS business FROM ing")
CLASSIFY_PAYMENT_TYPE_SQL = _q(f"SELECT *, {_PAYMENT} AS payment_type FROM ing")
CREATOR_TERRITORY_MAP_SQL = _q("SELECT * FROM cmap")
PHYSICIAN_TERRITORY_MAP_SQL = _q("SELECT * FROM pmap")
JOIN_CREATOR_TERRITORY_SQL = _q("SELECT * FROM j1")
JOIN_PHYSICIAN_TERRITORY_SQL = _q("SELECT * FROM j2")
FILL_TERRITORY_SQL = _q("SELECT * FROM filled")
PARSE_ORDER_DATES_SQL = _q(
    f"SELECT *, {_parse('order_created_date')} AS order_ts, {_parse('accession_timestamp')} AS accession_ts, "
    f"{_parse('collection_timestamp')} AS collection_ts FROM ing"
)
NORMALISE_LABELS_SQL = _q(
    f"SELECT *, {_title(_strip('accession_status'))} AS status_clean, {_title(_strip('business'))} AS business_clean "
    f"FROM (SELECT *, {_BUSINESS} AS business FROM ing) b"
)
ENRICHED_ORDERS_SQL = _q("SELECT * FROM enr")
CLEANED_ORDERS_SQL = _q("SELECT * FROM cln")
COHORT_ACCESSIONED_SQL = _q("SELECT * FROM acc")
COHORT_ORDERED_SQL = _q("SELECT * FROM ord")
COHORT_PROBLEM_CASE_SQL = _q("SELECT * FROM pc")
COHORT_ON_HOLD_SQL = _q("SELECT * FROM oh")
ORDERS_THIS_MONTH_SQL = _q("SELECT * FROM this_month")
ORDERS_PREVIOUS_MONTHS_SQL = _q("SELECT * FROM prev")
COMMON_PATIENTS_SQL = _q("SELECT * FROM common")
MATCHED_PATIENT_LINES_SQL = _q("SELECT * FROM matched")
DUPLICATE_PATIENTS_ORDERED_SQL = _q("SELECT * FROM dup_ord")
DUPLICATE_PATIENTS_ACCESSIONED_SQL = _q("SELECT * FROM dup_acc")
CANCELLED_IN_ORDERED_SQL = _q("SELECT * FROM canc")
REPEAT_PATIENTS_SQL = _q("SELECT * FROM rep")
REPEAT_IN_ACCESSIONED_SQL = _q("SELECT * FROM rep_acc")
REPEAT_IN_ORDERED_SQL = _q("SELECT * FROM rep_ord")
PATIENT_RETURN_INTERVALS_SQL = _q(
    "SELECT p.patient_name, p.test_ordered, p.earlier_lines, p.last_earlier_order, t.month_lines, t.first_month_order, "
    "CAST(date_diff('day', CAST(p.last_earlier_order AS DATE), CAST(t.first_month_order AS DATE)) AS INTEGER) "
    "AS gap_days "
    "FROM (SELECT patient_name, test_ordered, count(*) AS earlier_lines, max(order_ts) AS last_earlier_order "
    f"      FROM (SELECT DISTINCT {_DUMP_LIST}, order_ts FROM prev) GROUP BY ALL) p "
    "JOIN (SELECT patient_name, test_ordered, count(*) AS month_lines, min(order_ts) AS first_month_order "
    f"      FROM (SELECT DISTINCT {_DUMP_LIST}, order_ts FROM this_month) GROUP BY ALL) t "
    "ON t.patient_name IS NOT DISTINCT FROM p.patient_name AND t.test_ordered IS NOT DISTINCT FROM p.test_ordered"
)
RETURNING_PATIENT_AUDIT_SQL = _q(
    "SELECT 'repeat' AS audit_check, * FROM rep UNION ALL SELECT 'repeat_accessioned', * FROM rep_acc "
    "UNION ALL SELECT 'repeat_ordered', * FROM rep_ord"
)
AUDIT_FINDINGS_SQL = _q(
    "SELECT 'matched' AS audit_check, patient_name, test_ordered, amount FROM matched "
    "UNION ALL SELECT 'duplicate_ordered', patient_name, test_ordered, amount FROM dup_ord "
    "UNION ALL SELECT 'duplicate_accessioned', patient_name, test_ordered, amount FROM dup_acc "
    "UNION ALL SELECT 'cancelled', patient_name, NULL, amount FROM canc "
    "UNION ALL SELECT 'repeat', patient_name, NULL, amount FROM rep "
    "UNION ALL SELECT 'repeat_accessioned', patient_name, NULL, amount FROM rep_acc "
    "UNION ALL SELECT 'repeat_ordered', patient_name, NULL, amount FROM rep_ord"
)
COHORT_TOTALS_SQL = _q("SELECT accessioned_total, ordered_total FROM summary")
DEDUCTION_TOTALS_SQL = _q("SELECT matched_total, cancelled_total, duplicate_total FROM summary")
ADJUSTED_REVENUE_SUMMARY_SQL = _q("SELECT * FROM adjusted")
SUMMARY_LINES_SQL = _q(
    "SELECT CAST(line_no AS INTEGER) AS line_no, label, amount, '₹' || format('{:,.2f}', amount) AS amount_text FROM ("
    "SELECT 1 AS line_no, 'Accessioned Total' AS label, accessioned_total AS amount FROM adjusted "
    "UNION ALL SELECT 2, 'Ordered Total (original)', ordered_total FROM adjusted "
    "UNION ALL SELECT 3, 'Matched Patients', matched_total FROM adjusted "
    "UNION ALL SELECT 4, 'Cancelled Patients', cancelled_total FROM adjusted "
    "UNION ALL SELECT 5, 'Duplicate Patient Name', duplicate_total FROM adjusted "
    "UNION ALL SELECT 6, 'Ordered Total (adjusted)', adjusted_ordered_total FROM adjusted) s"
)
SHEET_ACCESSIONED_SQL = _q(f"SELECT strftime(final_date, '%d-%b-%Y') AS accession_date, {_REPORT} FROM acc")
SHEET_ORDERED_SQL = _q(f"SELECT strftime(order_ts, '%d-%b-%Y') AS order_date_v2, {_REPORT} FROM ord")
SHEET_PROBLEM_CASE_SQL = _q(f"SELECT strftime(order_ts, '%d-%b-%Y') AS order_date_v2, {_REPORT} FROM pc")
SHEET_ON_HOLD_SQL = _q(f"SELECT strftime(order_ts, '%d-%b-%Y') AS order_date_v2, {_REPORT} FROM oh")
CLEANED_SHEET_SQL = _q(
    f"SELECT {_DUMP_LIST}, business, payment_type, asm, region, strftime(order_ts, '%d-%b-%Y') AS order_date_v2, "
    "strftime(accession_ts, '%d-%b-%Y') AS accession_timestamp_v2, strftime(collection_ts, '%d-%b-%Y') AS collection_timestamp_v2, "
    "status_clean, business_clean FROM enr"
)
STATUS_LABEL_MAP_SQL = _q(
    f"SELECT accession_status, {_title(_strip('accession_status'))} AS status_clean, "
    "CASE WHEN sc = 'Accessioned' THEN 'Accessioned' WHEN sc IN ('Ordered', 'Collected') THEN 'Ordered' "
    "WHEN sc = 'Problem Case' THEN 'Problem Case' WHEN sc = 'On-Hold' THEN 'On-Hold' END AS cohort, dump_rows "
    f"FROM (SELECT accession_status, {_title(_strip('accession_status'))} AS sc, count(*) AS dump_rows FROM ing GROUP BY accession_status) g"
)
AMOUNT_TEXT_AUDIT_SQL = _q(
    f"SELECT amount AS raw_amount, {_amount('amount')} AS amount, "
    f"(amount IS NOT NULL AND amount NOT IN ({_TOKENS}) AND {_amount('amount')} IS NULL) AS unreadable, count(*) AS dump_rows "
    "FROM order_dump GROUP BY amount"
)
UNPARSED_ORDER_DATES_SQL = _q(
    f"SELECT order_created_date, count(*) AS dump_rows FROM ing WHERE order_created_date IS NOT NULL "
    f"AND ({_parse('order_created_date')}) IS NULL GROUP BY order_created_date"
)
DUPLICATE_DUMP_ROWS_SQL = _q(f"SELECT {_DUMP_LIST}, count(*) AS copies FROM ing GROUP BY ALL HAVING count(*) > 1")
STATUSES_OUTSIDE_COHORTS_SQL = _q(
    "SELECT status_clean, count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total FROM cln "
    f"WHERE order_ts BETWEEN {MONTH_START} AND {CUTOFF} "
    "AND (status_clean IS NULL OR status_clean NOT IN ('Accessioned', 'Ordered', 'Collected', 'Problem Case', 'On-Hold')) "
    "GROUP BY status_clean"
)
PHYSICIAN_LOOKUP_CONFLICTS_SQL = _q(
    "SELECT c.physician_name, c.lookup_rows, c.territories, CAST(coalesce(d.dump_rows, 0) AS BIGINT) AS dump_rows FROM "
    "(SELECT doctor_name AS physician_name, count(*) AS lookup_rows, count(DISTINCT (asm, region)) AS territories "
    " FROM physician_lookup GROUP BY doctor_name HAVING count(*) > 1) c "
    "LEFT JOIN (SELECT physician_name, count(*) AS dump_rows FROM ing GROUP BY physician_name) d "
    "ON c.physician_name IS NOT DISTINCT FROM d.physician_name"
)
CREATOR_LOOKUP_CONFLICTS_SQL = _q(
    "SELECT g.created_by, g.lookup_rows, k.asm AS kept_asm, k.region AS kept_region, g.territories FROM "
    "(SELECT email_id AS created_by, count(*) AS lookup_rows, count(DISTINCT (asm_name, region)) AS territories "
    " FROM creator_lookup GROUP BY email_id HAVING count(*) > 1) g "
    "JOIN cmap k ON g.created_by IS NOT DISTINCT FROM k.created_by"
)
ORDERS_WITHOUT_TERRITORY_SQL = _q(
    "SELECT created_by, physician_name, count(*) AS row_count, count(*) FILTER (WHERE asm IS NULL) AS missing_asm, "
    "count(*) FILTER (WHERE region IS NULL) AS missing_region FROM enr WHERE asm IS NULL OR region IS NULL "
    "GROUP BY created_by, physician_name"
)
EXCLUDED_ORDERS_BY_REASON_SQL = _q(
    "SELECT reason, count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total FROM ("
    f"SELECT amount, CASE WHEN order_ts IS NULL THEN 'no_order_time' WHEN order_ts > {CUTOFF} THEN 'after_cutoff' "
    "WHEN business_clean IS DISTINCT FROM 'Service' THEN 'not_service' "
    "WHEN payment_type IS NULL OR payment_type NOT IN ('B2B', 'B2C', 'Other') THEN 'not_billable' END AS reason FROM enr) r "
    "WHERE reason IS NOT NULL GROUP BY reason"
)
FANOUT_REVENUE_IMPACT_SQL = _q(
    "SELECT a.physician_name, CAST(a.n - coalesce(b.n, 0) AS BIGINT) AS extra_rows, "
    "CAST(a.s - coalesce(b.s, 0) AS DECIMAL(28,2)) AS extra_amount FROM "
    "(SELECT physician_name, count(*) AS n, coalesce(sum(amount), 0) AS s FROM cln GROUP BY physician_name) a "
    f"LEFT JOIN (SELECT physician_name, count(*) AS n, coalesce(sum(amount), 0) AS s FROM (SELECT DISTINCT {_DUMP_LIST} FROM cln) x "
    " GROUP BY physician_name) b ON a.physician_name IS NOT DISTINCT FROM b.physician_name "
    "WHERE a.n - coalesce(b.n, 0) > 0"
)
CANCELLED_LIST_COVERAGE_SQL = _q(
    "SELECT l.patient_name, l.list_entries, "
    "CAST((SELECT count(*) FROM ord WHERE ord.patient_name = l.patient_name) AS BIGINT) AS ordered_rows, "
    "CAST((SELECT coalesce(sum(amount), 0) FROM canc WHERE canc.patient_name = l.patient_name) AS DECIMAL(28,2)) AS deducted_amount "
    "FROM (SELECT patient_name, count(*) AS list_entries FROM cancelled_patients GROUP BY patient_name) l"
)
CLASSIFICATION_BREAKDOWN_SQL = _q(
    "SELECT business, payment_type, count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total, "
    "count(*) FILTER (WHERE amount IS NULL) AS null_amounts FROM enr GROUP BY business, payment_type"
)
COHORT_REVENUE_BY_TERRITORY_SQL = _q(
    "SELECT cohort, asm, region, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total "
    "FROM tagged GROUP BY cohort, asm, region"
)
DAILY_COHORT_REVENUE_SQL = _q(
    "SELECT cohort, CAST(order_ts AS DATE) AS order_day, count(*) AS lines, "
    "CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total FROM tagged GROUP BY cohort, CAST(order_ts AS DATE)"
)
FREE_OF_CHARGE_ORDERS_SQL = _q(
    "SELECT created_by, count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total FROM enr "
    f"WHERE order_ts BETWEEN {MONTH_START} AND {CUTOFF} AND (business = 'Service FOC' OR payment_type = 'FOC') "
    "GROUP BY created_by"
)
COUNTRY_RULE_AUDIT_SQL = _q(
    f"SELECT country, coalesce(country IN {_rule('intl_country')}, false) AS international, count(*) AS dump_rows "
    "FROM ing GROUP BY country"
)
CATEGORY_RULE_AUDIT_SQL = _q(
    "SELECT sample_category, coalesce(contains(lower(sample_category), 'service'), false) AS service, count(*) AS dump_rows "
    "FROM ing GROUP BY sample_category"
)
TERRITORY_FILL_SOURCES_SQL = _q(
    "SELECT asm_source, region_source, count(*) AS row_count FROM ("
    "SELECT CASE WHEN asm IS NOT NULL THEN 'creator' WHEN asm_fallback IS NOT NULL THEN 'physician' ELSE 'none' END AS asm_source, "
    "CASE WHEN region IS NOT NULL THEN 'creator' WHEN region_fallback IS NOT NULL THEN 'physician' ELSE 'none' END AS region_source "
    "FROM j2) s GROUP BY asm_source, region_source"
)

# Per-month summary: each month M with its own cleaned lines up to the 9th and run date the 15th.
_MONTHLY = """,
mrows AS (SELECT DISTINCT *, CAST(date_trunc('month', order_ts) AS DATE) AS report_month FROM enr
          WHERE order_ts IS NOT NULL AND day(order_ts) <= 9 AND business_clean = 'Service'
            AND payment_type IN ('B2B', 'B2C', 'Other')),
macc AS (SELECT * FROM mrows WHERE status_clean = 'Accessioned'),
mord AS (SELECT * FROM mrows WHERE status_clean IN ('Ordered', 'Collected')),
mmatched AS (SELECT DISTINCT report_month, patient_name, test_ordered, amount FROM
             (SELECT report_month, patient_name, test_ordered, amount FROM macc
              UNION ALL SELECT report_month, patient_name, test_ordered, amount FROM mord) u
             WHERE (report_month, patient_name) IN (SELECT report_month, patient_name FROM macc WHERE patient_name IS NOT NULL
                                                    INTERSECT SELECT report_month, patient_name FROM mord WHERE patient_name IS NOT NULL)),
mdup AS (SELECT DISTINCT report_month, patient_name, test_ordered, amount FROM mord
         WHERE (report_month, patient_name) IN (SELECT report_month, patient_name FROM mord WHERE patient_name IS NOT NULL
                                                GROUP BY ALL HAVING count(*) > 1)),
mcanc AS (SELECT DISTINCT report_month, patient_name, amount FROM mord
          WHERE patient_name IN (SELECT patient_name FROM cancelled_patients)),
months AS (SELECT DISTINCT CAST(date_trunc('month', order_ts) AS DATE) AS report_month FROM enr WHERE order_ts IS NOT NULL),
msum AS (SELECT m.report_month,
    CAST((SELECT coalesce(sum(amount), 0) FROM macc x WHERE x.report_month = m.report_month) AS DECIMAL(28,2)) AS accessioned_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM mord x WHERE x.report_month = m.report_month) AS DECIMAL(28,2)) AS ordered_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM mmatched x WHERE x.report_month = m.report_month) AS DECIMAL(28,2)) AS matched_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM mcanc x WHERE x.report_month = m.report_month) AS DECIMAL(28,2)) AS cancelled_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM mdup x WHERE x.report_month = m.report_month) AS DECIMAL(28,2)) AS duplicate_total
  FROM months m)
"""
MONTHLY_ADJUSTED_REVENUE_SQL = BASE + _MONTHLY + (
    "SELECT report_month, accessioned_total, ordered_total, matched_total, cancelled_total, duplicate_total, "
    "CAST(matched_total + cancelled_total + duplicate_total AS DECIMAL(28,2)) AS deductions, "
    "CAST(ordered_total - (matched_total + cancelled_total + duplicate_total) AS DECIMAL(28,2)) AS adjusted_ordered_total FROM msum"
)

BUILD_REPORT_SQL = _q(
    "SELECT * FROM ("
    "SELECT 'Accessioned' AS table_name, count(*) AS row_count FROM acc "
    "UNION ALL SELECT 'Ordered', count(*) FROM ord "
    "UNION ALL SELECT 'Problem Case', count(*) FROM pc HAVING count(*) > 0 "
    "UNION ALL SELECT 'On-Hold', count(*) FROM oh HAVING count(*) > 0 "
    "UNION ALL SELECT 'Raw Dump', count(*) FROM ing "
    "UNION ALL SELECT 'Cleaned Sheet', count(*) FROM enr "
    "UNION ALL SELECT 'Cancelled', count(*) FROM canc HAVING count(*) > 0 "
    "UNION ALL SELECT 'Audit Findings', (SELECT count(*) FROM matched) + (SELECT count(*) FROM dup_ord) "
    "  + (SELECT count(*) FROM dup_acc) + (SELECT count(*) FROM canc) + (SELECT count(*) FROM rep) "
    "  + (SELECT count(*) FROM rep_acc) + (SELECT count(*) FROM rep_ord) "
    "UNION ALL SELECT 'Summary', CAST(6 AS BIGINT)) t"
)

ORDERED_BACKLOG_AGING_SQL = _q(
    "SELECT age_band, count(*) AS lines, count(DISTINCT patient_name) AS patients, "
    "CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total, CAST(min(age) AS INTEGER) AS min_age_days, "
    "CAST(max(age) AS INTEGER) AS max_age_days FROM ("
    "SELECT *, CASE WHEN age BETWEEN 0 AND 1 THEN '0-1 days' WHEN age BETWEEN 2 AND 3 THEN '2-3 days' "
    "WHEN age BETWEEN 4 AND 7 THEN '4-7 days' WHEN age >= 8 THEN '8+ days' END AS age_band FROM ("
    "SELECT *, date_diff('day', CAST(order_ts AS DATE), DATE '2025-12-15') AS age FROM ord) a) b GROUP BY age_band"
)

# Per-territory summary: the period's deductions, each with one of the territories that hold such a line.
_SAME_TERRITORY = "x.asm IS NOT DISTINCT FROM t.asm AND x.region IS NOT DISTINCT FROM t.region"
_FIRST = "ORDER BY late, region NULLS LAST, asm NULLS LAST) = 1"
_TERRITORY = f""",
t_lines AS (SELECT 0 AS late, asm, region, patient_name, test_ordered, amount FROM ord
            UNION ALL SELECT 1, asm, region, patient_name, test_ordered, amount FROM acc),
t_matched AS (SELECT * FROM t_lines WHERE patient_name IN (SELECT patient_name FROM common)
              QUALIFY row_number() OVER (PARTITION BY patient_name, test_ordered, amount {_FIRST}),
t_dup AS (SELECT * FROM t_lines WHERE late = 0 AND patient_name IN (SELECT patient_name FROM dup_ord)
          QUALIFY row_number() OVER (PARTITION BY patient_name, test_ordered, amount {_FIRST}),
t_canc AS (SELECT * FROM t_lines WHERE late = 0 AND patient_name IN (SELECT patient_name FROM cancelled_patients)
           QUALIFY row_number() OVER (PARTITION BY patient_name, amount {_FIRST}),
territories AS (SELECT asm, region FROM acc UNION SELECT asm, region FROM ord),
t_sum AS (SELECT t.asm, t.region,
    CAST((SELECT coalesce(sum(amount), 0) FROM acc x WHERE {_SAME_TERRITORY}) AS DECIMAL(28,2)) AS accessioned_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM ord x WHERE {_SAME_TERRITORY}) AS DECIMAL(28,2)) AS ordered_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM t_matched x WHERE {_SAME_TERRITORY}) AS DECIMAL(28,2)) AS matched_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM t_canc x WHERE {_SAME_TERRITORY}) AS DECIMAL(28,2)) AS cancelled_total,
    CAST((SELECT coalesce(sum(amount), 0) FROM t_dup x WHERE {_SAME_TERRITORY}) AS DECIMAL(28,2)) AS duplicate_total
  FROM territories t)
"""
TERRITORY_ADJUSTED_REVENUE_SQL = BASE + _TERRITORY + (
    "SELECT asm, region, accessioned_total, ordered_total, matched_total, cancelled_total, duplicate_total, "
    "CAST(matched_total + cancelled_total + duplicate_total AS DECIMAL(28,2)) AS deductions, "
    "CAST(ordered_total - (matched_total + cancelled_total + duplicate_total) AS DECIMAL(28,2)) AS adjusted_ordered_total "
    "FROM t_sum"
)

# Follow-up lists. Each dump line counts once where only the dump's own columns matter.
_LINES = f"(SELECT DISTINCT {_DUMP_LIST}, order_ts, accession_ts, status_clean FROM cln)"
_SUM = "CAST(coalesce(sum({}), 0) AS DECIMAL(28,2))"
OPEN_ORDER_FOLLOWUP_SQL = _q(
    f"SELECT asm, region, status_clean, order_ts < {MONTH_START} AS carried_over, CAST(order_ts AS DATE) AS order_day, "
    "CAST(DATE '2025-12-15' - CAST(order_ts AS DATE) AS INTEGER) AS days_open, order_number, patient_name, physician_name, "
    "facility, test_ordered, amount FROM cln WHERE status_clean IN ('Ordered', 'Collected', 'Problem Case', 'On-Hold')"
)
DEDUCTION_OVERLAP_SQL = _q(
    "SELECT matched, duplicate, cancelled, count(*) AS line_count, " + _SUM.format("amount") + " AS amount_total FROM ("
    "SELECT amount, coalesce(patient_name IN (SELECT patient_name FROM common), false) AS matched, "
    "patient_name IS NOT NULL AND count(*) OVER (PARTITION BY patient_name) > 1 AS duplicate, "
    "coalesce(patient_name IN (SELECT patient_name FROM cancelled_patients), false) AS cancelled FROM ord) GROUP BY ALL"
)


def _alike(c: str) -> str:
    return f"lower(regexp_replace({_strip(c)}, '{_WS}+', ' ', 'g'))"


def _missed(source: str) -> str:
    return (
        f"(o.patient_name NOT IN (SELECT patient_name FROM {source} WHERE patient_name IS NOT NULL) AND "
        f"{_alike('o.patient_name')} IN (SELECT {_alike('patient_name')} FROM {source} WHERE patient_name IS NOT NULL))"
    )


MISSED_NAME_MATCHES_SQL = _q(
    "SELECT patient_name, missed_match, missed_duplicate, missed_cancellation, ordered_rows, ordered_amount FROM ("
    f"SELECT o.patient_name, {_missed('acc')} AS missed_match, o.ordered_rows = 1 AND (SELECT count(DISTINCT x.patient_name) FROM ord x "
    f"WHERE {_alike('x.patient_name')} = {_alike('o.patient_name')}) > 1 AS missed_duplicate, "
    f"{_missed('cancelled_patients')} AS missed_cancellation, o.ordered_rows, o.ordered_amount FROM ("
    "SELECT patient_name, count(*) AS ordered_rows, " + _SUM.format("amount") + " AS ordered_amount FROM ord "
    "WHERE patient_name IS NOT NULL GROUP BY 1) o) WHERE missed_match OR missed_duplicate OR missed_cancellation"
)
ACCESSION_MONTH_CARRYOVER_SQL = _q(
    "SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, "
    "CAST(date_trunc('month', coalesce(accession_ts, order_ts)) AS DATE) AS accession_month, count(*) AS line_count, "
    + _SUM.format("amount") + " AS amount_total FROM cln WHERE status_clean = 'Accessioned' GROUP BY 1, 2"
)
_NOW = f"order_ts BETWEEN {MONTH_START} AND {CUTOFF}"
_BEFORE = "order_ts BETWEEN TIMESTAMP '2025-11-01 00:00:00' AND TIMESTAMP '2025-11-09 23:59:59'"
PHYSICIAN_REFERRAL_CHANGE_SQL = _q(
    "SELECT *, CAST(current_amount - previous_amount AS DECIMAL(28,2)) AS amount_change FROM (SELECT physician_name, "
    f"count(*) FILTER ({_NOW}) AS current_lines, count(*) FILTER ({_BEFORE}) AS previous_lines, "
    f"CAST(coalesce(sum(amount) FILTER ({_NOW}), 0) AS DECIMAL(28,2)) AS current_amount, "
    f"CAST(coalesce(sum(amount) FILTER ({_BEFORE}), 0) AS DECIMAL(28,2)) AS previous_amount "
    f"FROM {_LINES} WHERE {_NOW} OR {_BEFORE} GROUP BY 1)"
)
UNPAID_REVENUE_AGING_SQL = _q(
    "SELECT facility, count(*) AS line_count, " + ", ".join(
        _SUM.format(f"CASE WHEN age {test} THEN amount END") + f" AS {name}"
        for name, test in (("due_to_30", "<= 30"), ("due_31_60", "BETWEEN 31 AND 60"), ("due_61_90", "BETWEEN 61 AND 90"), ("due_over_90", "> 90"))
    ) + ", " + _SUM.format("amount") + " AS due_total FROM ("
    f"SELECT *, DATE '2025-12-15' - CAST(coalesce(accession_ts, order_ts) AS DATE) AS age FROM {_LINES} "
    "WHERE status_clean IN ('Accessioned', 'Reported') AND payment_status IN ('Pending', 'Partially Paid')) GROUP BY 1"
)
DISCOUNTS_BY_FACILITY_SQL = _q(
    f"SELECT facility, count(*) AS line_count, {_SUM.format('amount')} AS billed_total, {_SUM.format('usual')} AS usual_total, "
    "CAST(sum(usual) - sum(amount) AS DECIMAL(28,2)) AS discount_total "
    f"FROM (SELECT * FROM {_LINES} WHERE test_ordered IS NOT NULL AND amount > 0) l JOIN ("
    f"SELECT test_ordered, amount AS usual FROM {_LINES} WHERE test_ordered IS NOT NULL AND amount > 0 GROUP BY 1, 2 "
    "QUALIFY row_number() OVER (PARTITION BY test_ordered ORDER BY count(*) DESC, amount DESC) = 1) u USING (test_ordered) GROUP BY 1"
)
_GENDER = f"lower({_strip('patient_gender')})"
_AGE = f"TRY_CAST(regexp_extract(patient_age, '^{_WS}*([0-9]{{1,3}}){_WS}*[Yy]?{_WS}*$', 1) AS INTEGER)"
NAMESAKE_DEDUCTIONS_SQL = _q(
    "SELECT * FROM (SELECT patient_name, "
    f"bool_or(coalesce({_GENDER} IN ('m', 'male'), false)) AND bool_or(coalesce({_GENDER} IN ('f', 'female'), false)) AS gender_conflict, "
    f"coalesce(max({_AGE}) - min({_AGE}) > 1, false) AS age_conflict "
    "FROM (SELECT patient_name, patient_gender, patient_age FROM acc UNION ALL SELECT patient_name, patient_gender, patient_age FROM ord) "
    "GROUP BY 1) JOIN (SELECT patient_name, "
    + _SUM.format("CASE WHEN deduction = 'matched' THEN amount END") + " AS matched_deducted, "
    + _SUM.format("CASE WHEN deduction = 'duplicate' THEN amount END") + " AS duplicate_deducted FROM ("
    "SELECT patient_name, amount, 'matched' AS deduction FROM matched UNION ALL SELECT patient_name, amount, 'duplicate' FROM dup_ord) "
    "GROUP BY 1) USING (patient_name) WHERE gender_conflict OR age_conflict"
)
