"""Reference SQL (DuckDB) for the ledger queries, used to test the Spark operators.

Each constant is a complete query over the six landed tables registered as
views under their own names.  They share ``ledger_steps.sql``, an
independent SQL formulation of the ledger build, and state the report
semantics directly in SQL, so a disagreement points at one side's mistake.
Ranking ties are broken exactly as the operators do (value, then name in
binary order), and money is cast to ``DECIMAL(18,2)`` as in the Spark tables.
"""

from __future__ import annotations

from pathlib import Path

LEDGER_STEPS = (Path(__file__).with_name("ledger_steps.sql")).read_text().rstrip()


def over_ledger(select_sql: str, steps: str = "") -> str:
    """A query over the ledger steps; ``steps`` adds named steps (", name AS (...)") first."""
    return f"{LEDGER_STEPS}{steps}\n{select_sql}"


SPEND = "flow IN ('expense', 'refund')"
AS_OF_MONTH = "'2026-12'"

CLASSIFIED_LEDGER = over_ledger(
    "SELECT household_id, export_id, line_no, txn_ts, month, merchant, category, account, statement, amount, "
    "flow, spend, income_source FROM ledger"
)
SCOPE_FILTER = over_ledger("SELECT household_id, export_id, line_no FROM ledger")
CATEGORY_OVERRIDES = over_ledger(
    "SELECT household_id, export_id, line_no, original_category, category FROM ledger"
)
EXPENSE_CATEGORIES = over_ledger(
    "SELECT DISTINCT household_id, category FROM ledger WHERE amount < 0 AND category IS NOT NULL"
)
INTERNAL_TRANSFERS = over_ledger("SELECT household_id, export_id, line_no, is_transfer FROM ledger WHERE amount < 0")
LABEL_INFLOWS = over_ledger(
    "SELECT household_id, export_id, line_no, flow, income_source, rule_id FROM ledger WHERE amount > 0"
)

MONTHLY_SUMMARY_BODY = f"""
  SELECT household_id, month,
    CAST(coalesce(sum(CASE WHEN {SPEND} THEN spend END), 0) AS DECIMAL(18,2)) AS expenses,
    CAST(coalesce(sum(CASE WHEN flow = 'income' THEN amount END), 0) AS DECIMAL(18,2)) AS income,
    CAST(coalesce(sum(CASE WHEN flow = 'transfer_in' THEN amount END), 0) AS DECIMAL(18,2)) AS transfers
  FROM ledger WHERE flow IN ('expense', 'refund', 'income', 'transfer_in')
  GROUP BY household_id, month
"""
MONTHLY_SUMMARY = over_ledger(MONTHLY_SUMMARY_BODY)

CATEGORY_RANKED = f"""
  SELECT household_id, category, CAST(sum(spend) AS DECIMAL(18,2)) AS total, count(*) AS count,
    CAST(row_number() OVER (PARTITION BY household_id ORDER BY sum(spend) DESC, category) AS INTEGER) AS "rank"
  FROM ledger WHERE {SPEND} AND category IS NOT NULL
  GROUP BY household_id, category
"""
CATEGORY_TOTALS = over_ledger(
    f'SELECT household_id, "rank", category, total, count FROM ({CATEGORY_RANKED}) WHERE "rank" <= 15'
)
CATEGORY_RANK = over_ledger(
    f'SELECT household_id, category, "rank", CAST(("rank" - 1) % 15 AS INTEGER) AS slot, total FROM ({CATEGORY_RANKED})'
)
CATEGORY_BY_MONTH_BODY = f"""
  SELECT t.household_id, t.category, m.month, CAST(coalesce(v.v, 0) AS DECIMAL(18,2)) AS total
  FROM (SELECT household_id, category FROM ({CATEGORY_RANKED}) WHERE "rank" <= 15) t
  JOIN (SELECT DISTINCT household_id, month FROM ledger WHERE {SPEND} AND category IS NOT NULL) m USING (household_id)
  LEFT JOIN (SELECT household_id, category, month, sum(spend) AS v FROM ledger WHERE {SPEND} GROUP BY ALL) v
    ON v.household_id = t.household_id AND v.category = t.category AND v.month = m.month
"""
CATEGORY_BY_MONTH = over_ledger(CATEGORY_BY_MONTH_BODY)

INCOME_BY_SOURCE_BODY = """
  SELECT household_id,
    CAST(row_number() OVER (PARTITION BY household_id ORDER BY sum(amount) DESC, income_source) AS INTEGER) AS "rank",
    income_source, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS count
  FROM ledger WHERE flow = 'income' GROUP BY household_id, income_source
"""
INCOME_BY_SOURCE = over_ledger(INCOME_BY_SOURCE_BODY)
INCOME_BY_MONTH = over_ledger("""
  SELECT s.household_id, s.income_source, m.month, CAST(coalesce(v.v, 0) AS DECIMAL(18,2)) AS total
  FROM (SELECT DISTINCT household_id, income_source FROM ledger WHERE flow = 'income') s
  JOIN (SELECT DISTINCT household_id, month FROM ledger WHERE flow = 'income') m USING (household_id)
  LEFT JOIN (SELECT household_id, income_source, month, sum(amount) AS v FROM ledger WHERE flow = 'income' GROUP BY ALL) v
    ON v.household_id = s.household_id AND v.income_source = s.income_source AND v.month = m.month
""")
EXPENSE_LIST = over_ledger(f"""
  SELECT household_id,
    row_number() OVER (PARTITION BY household_id ORDER BY CASE WHEN flow = 'refund' THEN 1 ELSE 0 END, line_no) AS position,
    export_id, line_no, strftime(txn_ts, '%Y-%m-%d') AS txn_date, merchant, category, account, spend, month
  FROM ledger WHERE {SPEND}
""")
INCOME_LIST = over_ledger("""
  SELECT household_id, row_number() OVER (PARTITION BY household_id ORDER BY line_no) AS position,
    export_id, line_no, strftime(txn_ts, '%Y-%m-%d') AS txn_date, income_source, amount, account, month
  FROM ledger WHERE flow = 'income'
""")
ACTIVE_MONTHS = over_ledger(f"""
  SELECT household_id, CAST(row_number() OVER (PARTITION BY household_id ORDER BY month) AS INTEGER) AS month_index, month
  FROM ({MONTHLY_SUMMARY_BODY})
""")
LATEST_MONTH = over_ledger(f"SELECT household_id, max(month) AS month FROM ({MONTHLY_SUMMARY_BODY}) GROUP BY household_id")
COMPLETED_MONTHS = over_ledger(f"SELECT * FROM ({MONTHLY_SUMMARY_BODY}) WHERE month <> {AS_OF_MONTH}")
MONTHLY_NET = over_ledger(f"""
  SELECT household_id, month, CAST(income - expenses AS DECIMAL(18,2)) AS net, income - expenses >= 0 AS surplus
  FROM ({MONTHLY_SUMMARY_BODY})
""")
FLOW_CUBE = over_ledger("""
  SELECT household_id, month, flow, category, income_source, count(*) AS rows,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount, CAST(sum(spend) AS DECIMAL(18,2)) AS spend
  FROM ledger GROUP BY household_id, month, flow, category, income_source
""")
MERCHANT_CUBE = over_ledger(f"""
  SELECT household_id, month, merchant, CAST(sum(spend) AS DECIMAL(18,2)) AS total
  FROM ledger WHERE {SPEND} AND merchant IS NOT NULL GROUP BY household_id, month, merchant
""")
LEDGER_RECONCILIATION = over_ledger("""
  SELECT household_id, month, count(*) AS rows,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount_total,
    CAST(coalesce(sum(CASE WHEN flow = 'expense' THEN amount END), 0) AS DECIMAL(18,2)) AS expense_amount,
    CAST(coalesce(sum(CASE WHEN flow = 'refund' THEN amount END), 0) AS DECIMAL(18,2)) AS refund_amount,
    CAST(coalesce(sum(CASE WHEN flow = 'income' THEN amount END), 0) AS DECIMAL(18,2)) AS income_amount,
    CAST(coalesce(sum(CASE WHEN flow = 'transfer_in' THEN amount END), 0) AS DECIMAL(18,2)) AS transfer_in_amount,
    CAST(coalesce(sum(CASE WHEN flow = 'transfer_out' THEN amount END), 0) AS DECIMAL(18,2)) AS transfer_out_amount,
    count(*) FILTER (WHERE flow = 'ignored') AS ignored_rows,
    coalesce(sum(amount) FILTER (WHERE flow <> 'ignored'), 0) = coalesce(sum(amount), 0) AS balanced
  FROM ledger GROUP BY household_id, month
""")
CATEGORY_DOMAIN = over_ledger(f"""
  SELECT household_id, CAST(row_number() OVER (PARTITION BY household_id ORDER BY category) AS INTEGER) AS position, category
  FROM (SELECT DISTINCT household_id, category FROM ledger WHERE {SPEND} AND category IS NOT NULL)
""")
TOP_MERCHANTS_BODY = f"""
  SELECT household_id, period, CAST("rank" AS INTEGER) AS "rank", merchant, CAST(total AS DECIMAL(18,2)) AS total FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, period ORDER BY total DESC, merchant) AS "rank" FROM (
      SELECT household_id, month AS period, merchant, sum(spend) AS total
      FROM ledger WHERE {SPEND} AND merchant IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT household_id, 'all' AS period, merchant, sum(spend) AS total
      FROM ledger WHERE {SPEND} AND merchant IS NOT NULL GROUP BY ALL))
  WHERE "rank" <= 12
"""
TOP_MERCHANTS = over_ledger(TOP_MERCHANTS_BODY)
PERCENT_OF_LEADER = over_ledger(f"""
  SELECT household_id, period, "rank", merchant, total,
    CAST(floor(total * 100 / leader + 0.5) AS BIGINT) AS pct FROM (
      SELECT *, CASE WHEN max(CASE WHEN "rank" = 1 THEN total END) OVER (PARTITION BY household_id, period) = 0 THEN 1
                     ELSE max(CASE WHEN "rank" = 1 THEN total END) OVER (PARTITION BY household_id, period) END AS leader
      FROM ({TOP_MERCHANTS_BODY}))
""")
PERIOD_CATEGORIES = over_ledger(f"""
  SELECT household_id, 'all' AS period, "rank", category, total FROM ({CATEGORY_RANKED}) WHERE "rank" <= 15
  UNION ALL
  SELECT household_id, period, "rank", category, CAST(floor(exact + 0.5) AS DECIMAL(18,2)) AS total FROM (
    SELECT household_id, month AS period, category, sum(spend) AS exact,
      CAST(row_number() OVER (PARTITION BY household_id, month ORDER BY sum(spend) DESC, category) AS INTEGER) AS "rank"
    FROM ledger WHERE {SPEND} AND category IS NOT NULL GROUP BY household_id, month, category)
  WHERE "rank" <= 15
""")
PERIOD_INCOME = over_ledger(f"""
  SELECT household_id, 'all' AS period, "rank", income_source, total FROM ({INCOME_BY_SOURCE_BODY})
  UNION ALL
  SELECT household_id, month AS period,
    CAST(row_number() OVER (PARTITION BY household_id, month ORDER BY sum(amount) DESC, income_source) AS INTEGER) AS "rank",
    income_source, CAST(floor(sum(amount) + 0.5) AS DECIMAL(18,2)) AS total
  FROM ledger WHERE flow = 'income' GROUP BY household_id, month, income_source
""")
DENSE_SERIES = over_ledger(f"""
  SELECT t.household_id, t.category, m.month, CAST(coalesce(v.v, 0) AS DECIMAL(18,2)) AS total
  FROM (SELECT household_id, category FROM ({CATEGORY_RANKED}) WHERE "rank" <= 15) t
  JOIN ({MONTHLY_SUMMARY_BODY}) m USING (household_id)
  LEFT JOIN (SELECT household_id, category, month, sum(spend) AS v FROM ledger WHERE {SPEND} GROUP BY ALL) v
    ON v.household_id = t.household_id AND v.category = t.category AND v.month = m.month
""")
ACTIVE_MONTH_AVERAGE = over_ledger("""
  SELECT s.household_id, s.income_source, a.avg_active
  FROM (SELECT DISTINCT household_id, income_source FROM ledger WHERE flow = 'income') s
  LEFT JOIN (
    SELECT household_id, income_source, avg(CAST(v AS DOUBLE)) AS avg_active FROM (
      SELECT household_id, income_source, month, sum(amount) AS v FROM ledger WHERE flow = 'income' GROUP BY ALL)
    WHERE v > 0 GROUP BY ALL) a
  ON a.household_id = s.household_id AND a.income_source = s.income_source
""")

LISTING = f"""
  SELECT household_id, export_id, line_no, strftime(txn_ts, '%Y-%m-%d') AS txn_date, merchant, category, account, spend, month
  FROM ledger WHERE {SPEND}
"""
SEARCH_TRANSACTIONS = over_ledger(
    f"SELECT * FROM ({LISTING}) WHERE month = '2026-06' AND contains(lower(merchant), lower('BRAMble'))"
)
SELECTION_TOTALS = over_ledger(f"""
  SELECT household_id,
    count(*) FILTER (WHERE month = '2026-06' AND contains(lower(merchant), 'bramble')) AS rows,
    CAST(coalesce(sum(spend) FILTER (WHERE month = '2026-06' AND contains(lower(merchant), 'bramble')), 0) AS DECIMAL(18,2)) AS total
  FROM ({LISTING}) GROUP BY household_id
""")
DRILL_DOWN_CATEGORY = over_ledger(f"SELECT * FROM ({LISTING}) WHERE category = 'Groceries'")
DRILL_DOWN_MERCHANT = over_ledger(
    f"SELECT * FROM ({LISTING}) WHERE month = '2026-06' AND contains(lower(merchant), 'bramblecart')"
)
DRILL_DOWN_MONTH = over_ledger(f"SELECT * FROM ({LISTING}) WHERE month = '2026-06'")
TRANSACTION_PAGE = over_ledger(f"""
  SELECT household_id, position, export_id, line_no, txn_date, merchant, category, account, spend FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY household_id ORDER BY txn_date DESC, line_no) AS INTEGER) AS position
    FROM ({LISTING})) WHERE position <= 200
""")
INCOME_DRILL_DOWN = over_ledger("""
  SELECT household_id,
    CAST(row_number() OVER (PARTITION BY household_id ORDER BY strftime(txn_ts, '%Y-%m-%d') DESC, line_no) AS INTEGER) AS position,
    export_id, line_no, strftime(txn_ts, '%Y-%m-%d') AS txn_date, income_source, amount, account, month
  FROM ledger WHERE flow = 'income' AND income_source = 'Primary Salary'
""")

INCOME_DRILL_DOWN_BY_MONTH = over_ledger("""
  SELECT household_id,
    CAST(row_number() OVER (PARTITION BY household_id ORDER BY strftime(txn_ts, '%Y-%m-%d') DESC, line_no) AS INTEGER) AS position,
    export_id, line_no, strftime(txn_ts, '%Y-%m-%d') AS txn_date, income_source, amount, account, month,
    count(*) OVER (PARTITION BY household_id) AS selected_rows,
    CAST(sum(amount) OVER (PARTITION BY household_id) AS DECIMAL(18,2)) AS selected_total
  FROM ledger WHERE flow = 'income' AND month = '2026-06'
""")

TRANSACTION_SEARCH_PAGE = over_ledger("""
  SELECT * FROM (
    SELECT household_id,
      CAST(row_number() OVER (PARTITION BY household_id ORDER BY spend DESC, line_no) AS INTEGER) AS position,
      export_id, line_no, strftime(txn_ts, '%Y-%m-%d') AS txn_date, merchant, category, account, spend, month,
      count(*) OVER (PARTITION BY household_id) AS matches,
      CAST(sum(spend) OVER (PARTITION BY household_id) AS DECIMAL(18,2)) AS matched_total
    FROM ledger WHERE flow IN ('expense', 'refund') AND contains(lower(merchant), 'ar'))
  WHERE position <= 200
""")

REFUND_MATCHES = over_ledger("""
  SELECT r.household_id, r.export_id, r.line_no, r.month, r.amount, p.line_no AS purchase_line_no,
    p.month AS purchase_month, CAST(date_diff('day', CAST(p.txn_ts AS DATE), CAST(r.txn_ts AS DATE)) AS INTEGER) AS lag_days
  FROM ledger r LEFT JOIN ledger p ON p.flow = 'expense' AND p.household_id = r.household_id
    AND p.merchant = r.merchant AND p.account = r.account AND p.txn_ts <= r.txn_ts AND p.spend >= r.amount
  WHERE r.flow = 'refund'
  QUALIFY row_number() OVER (PARTITION BY r.export_id, r.line_no ORDER BY p.txn_ts DESC NULLS LAST, p.line_no) = 1
""")

LATEST_SNAPSHOT = """
  SELECT household_id, export_id, file_path, modified_ts FROM (
    SELECT f.*, row_number() OVER (PARTITION BY household_id ORDER BY modified_ts DESC, file_path DESC, export_id DESC) AS rn
    FROM export_files f
    WHERE starts_with(file_path, '/landing/' || CAST(household_id AS VARCHAR) || '/')
      AND length(file_path) > length('/landing/' || CAST(household_id AS VARCHAR) || '/')
      AND position('/' IN substr(file_path, length('/landing/' || CAST(household_id AS VARCHAR) || '/') + 1)) = 0
      AND ends_with(file_name, '.csv') AND contains(lower(file_name), 'transaction'))
  WHERE rn = 1
"""

DEDUP_FIRST = over_ledger("SELECT household_id, export_id, line_no FROM dedup")
OVERRIDE_CHAIN_TABLE = over_ledger("""
  SELECT DISTINCT household_id, merchant, original_category AS category, category AS final_category
  FROM ledger WHERE merchant IS NOT NULL AND original_category IS NOT NULL AND category IS DISTINCT FROM original_category
""")
OVERRIDE_COUNTS = over_ledger("""
  SELECT o.household_id, o.rule_id, r.priority, count(*) AS hits
  FROM ovr o JOIN override_rules r ON r.rule_id = o.rule_id
  WHERE o.hit GROUP BY o.household_id, o.rule_id, r.priority
""")
MISSING_ACCOUNTS_BODY = """
  SELECT t.household_id, t.account, coalesce(a.available, CAST([] AS VARCHAR[])) AS available
  FROM (SELECT DISTINCT h.household_id, unnest(h.tracked_accounts) AS account
        FROM households h JOIN snap s ON s.household_id = h.household_id) t
  LEFT JOIN (SELECT household_id, list_sort(list(DISTINCT account)) AS available
             FROM dedup WHERE account IS NOT NULL GROUP BY household_id) a ON a.household_id = t.household_id
  WHERE NOT EXISTS (SELECT 1 FROM dedup d WHERE d.household_id = t.household_id AND d.account = t.account)
"""
MISSING_ACCOUNTS = over_ledger(MISSING_ACCOUNTS_BODY)
STAGE_COUNTS_BODY = """
  SELECT s.household_id,
    (SELECT count(DISTINCT l.line_no) FROM export_lines l WHERE l.export_id = s.export_id) AS rows_read,
    (SELECT count(*) FROM dedup d WHERE d.export_id = s.export_id) AS rows_after_dedup,
    (SELECT count(*) FROM ledger x WHERE x.household_id = s.household_id) AS rows_in_scope,
    (SELECT count(*) FROM ledger x WHERE x.household_id = s.household_id) = 0 AS empty_scope,
    (SELECT count(*) FROM ledger x WHERE x.household_id = s.household_id AND x.flow IN ('expense', 'refund')) AS spend_rows,
    (SELECT count(*) FROM ledger x WHERE x.household_id = s.household_id AND x.flow = 'income') AS income_rows,
    (SELECT count(*) FROM ledger x WHERE x.household_id = s.household_id AND x.flow = 'transfer_in') AS transfer_in_rows,
    (SELECT count(*) FROM ledger x WHERE x.household_id = s.household_id AND x.flow = 'transfer_out') AS transfer_out_rows,
    (SELECT count(*) FROM ledger x WHERE x.household_id = s.household_id AND x.flow = 'ignored') AS ignored_rows
  FROM snap s
"""
STAGE_COUNTS = over_ledger(STAGE_COUNTS_BODY)
CHECK_RUN = over_ledger(f"""
  SELECT c.household_id, c.rows_after_dedup, c.rows_in_scope, c.empty_scope,
    coalesce((SELECT list_sort(list(m.account)) FROM ({MISSING_ACCOUNTS_BODY}) m WHERE m.household_id = c.household_id),
             CAST([] AS VARCHAR[])) AS missing_accounts,
    (SELECT count(*) FROM ovr o WHERE o.hit AND o.household_id = c.household_id) AS override_hits
  FROM ({STAGE_COUNTS_BODY}) c
""")
KPIS_BODY = f"""
  SELECT s.household_id, coalesce(d.months, 0) AS months,
    CAST(coalesce(d.ti, 0) AS DECIMAL(18,2)) AS total_income,
    CAST(coalesce(d.ts, 0) AS DECIMAL(18,2)) AS total_spend,
    CAST(coalesce(d.ti, 0) - coalesce(d.ts, 0) AS DECIMAL(18,2)) AS net,
    CAST(coalesce(d.ti, 0) AS DOUBLE) / greatest(coalesce(d.months, 0), 1) AS avg_income,
    CAST(coalesce(d.ts, 0) AS DOUBLE) / greatest(coalesce(d.months, 0), 1) AS avg_spend,
    CAST(coalesce(d.ti, 0) AS DOUBLE) / greatest(coalesce(d.months, 0), 1)
      - CAST(coalesce(d.ts, 0) AS DOUBLE) / greatest(coalesce(d.months, 0), 1) AS avg_net,
    CASE WHEN coalesce(d.ti, 0) > 0 THEN CAST(d.ti - d.ts AS DOUBLE) / CAST(d.ti AS DOUBLE) * 100 ELSE 0.0 END AS savings_rate
  FROM snap s LEFT JOIN (
    SELECT household_id, count(*) AS months, sum(income) AS ti, sum(expenses) AS ts
    FROM ({MONTHLY_SUMMARY_BODY}) WHERE month <> {AS_OF_MONTH} GROUP BY household_id) d
  ON d.household_id = s.household_id
"""
CASHFLOW_KPIS = over_ledger(KPIS_BODY)
MONTHLY_VS_AVERAGE = over_ledger(f"""
  SELECT m.household_id, m.month, m.expenses, m.income, k.avg_spend, k.avg_income
  FROM ({MONTHLY_SUMMARY_BODY}) m LEFT JOIN ({KPIS_BODY}) k ON k.household_id = m.household_id
""")
TOP_TREND_BODY = f"""
  SELECT household_id, "rank", category, total FROM (
    SELECT household_id, category, CAST(sum(total) AS DECIMAL(18,2)) AS total,
      CAST(row_number() OVER (PARTITION BY household_id ORDER BY sum(total) DESC, category) AS INTEGER) AS "rank"
    FROM ({CATEGORY_BY_MONTH_BODY}) GROUP BY household_id, category)
  WHERE "rank" <= 5
"""
TOP_TREND_CATEGORIES = over_ledger(TOP_TREND_BODY)
CATEGORY_TREND_SERIES = over_ledger(f"""
  SELECT t.household_id, t.category, m.month, t."rank", CAST(coalesce(v.v, 0) AS DECIMAL(18,2)) AS total
  FROM ({TOP_TREND_BODY}) t JOIN ({MONTHLY_SUMMARY_BODY}) m ON m.household_id = t.household_id
  LEFT JOIN (SELECT household_id, category, month, sum(spend) AS v FROM ledger WHERE {SPEND} GROUP BY ALL) v
    ON v.household_id = t.household_id AND v.category = t.category AND v.month = m.month
""")
TOP_INCOME_SERIES_BODY = f"""
  SELECT household_id, income_source, "rank", false AS pinned FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.household_id ORDER BY b."rank") AS n
    FROM ({INCOME_BY_SOURCE_BODY}) b JOIN households h ON h.household_id = b.household_id
    WHERE h.hidden_income_label IS NULL OR b.income_source <> h.hidden_income_label)
  WHERE n <= 3
  UNION ALL
  SELECT b.household_id, b.income_source, b."rank", true AS pinned
  FROM ({INCOME_BY_SOURCE_BODY}) b JOIN households h ON h.household_id = b.household_id
  WHERE b.income_source = h.pinned_income_label AND NOT EXISTS (
    SELECT 1 FROM (
      SELECT b2.household_id, b2.income_source, row_number() OVER (PARTITION BY b2.household_id ORDER BY b2."rank") AS n
      FROM ({INCOME_BY_SOURCE_BODY}) b2 JOIN households h2 ON h2.household_id = b2.household_id
      WHERE h2.hidden_income_label IS NULL OR b2.income_source <> h2.hidden_income_label) t
    WHERE t.n <= 3 AND t.household_id = b.household_id AND t.income_source = b.income_source)
"""
TOP_INCOME_SERIES = over_ledger(TOP_INCOME_SERIES_BODY)
INCOME_TREND_SERIES = over_ledger(f"""
  SELECT t.household_id, t.income_source, m.month, CAST(coalesce(v.v, 0) AS DECIMAL(18,2)) AS total,
    a.avg_active, t.pinned
  FROM ({TOP_INCOME_SERIES_BODY}) t JOIN ({MONTHLY_SUMMARY_BODY}) m ON m.household_id = t.household_id
  LEFT JOIN (SELECT household_id, income_source, month, sum(amount) AS v FROM ledger WHERE flow = 'income' GROUP BY ALL) v
    ON v.household_id = t.household_id AND v.income_source = t.income_source AND v.month = m.month
  LEFT JOIN (
    SELECT household_id, income_source, avg(CAST(v AS DOUBLE)) AS avg_active FROM (
      SELECT household_id, income_source, month, sum(amount) AS v FROM ledger WHERE flow = 'income' GROUP BY ALL)
    WHERE v > 0 GROUP BY ALL) a ON a.household_id = t.household_id AND a.income_source = t.income_source
""")
PARSE_DATES = r"""
  SELECT export_id, line_no, txn_ts, txn_ts IS NOT NULL AS parsed FROM (
    SELECT export_id, line_no, CAST(coalesce(
      CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(d, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(d, '%m/%d/%y') END,
      CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(d, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(d, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN try_strptime(d, '%b %d, %Y') END,
      CASE WHEN regexp_full_match(d, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(d, '%B %d, %Y') END
    ) AS TIMESTAMP) AS txn_ts
    FROM (SELECT DISTINCT export_id, line_no,
            regexp_replace(CASE WHEN txn_date = '' OR txn_date IN ('NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN')
                                THEN NULL ELSE txn_date END, '^\s+|\s+$', '', 'g') AS d
          FROM export_lines))
"""
COERCE_AMOUNTS = r"""
  SELECT export_id, line_no,
    CASE WHEN regexp_full_match(am, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN
      CASE WHEN contains(lower(am), 'e') THEN try_cast(try_cast(am AS DOUBLE) AS DECIMAL(18,2))
           ELSE try_cast(try_cast(am AS DECIMAL(38,10)) AS DECIMAL(18,2)) END
    END AS amount
  FROM (SELECT DISTINCT export_id, line_no,
          regexp_replace(CASE WHEN amount = '' OR amount IN ('NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN')
                              THEN NULL ELSE amount END, '^\s+|\s+$', '', 'g') AS am
        FROM export_lines)
"""

FILE_PAIRS = """,
ranked_files AS (
  SELECT q.*, row_number() OVER (PARTITION BY household_id ORDER BY modified_ts DESC, file_path DESC, export_id DESC) AS newest
  FROM qual q WHERE qualifies
),
pair AS (
  SELECT n.household_id, n.export_id AS new_id, p.export_id AS prev_id
  FROM ranked_files n LEFT JOIN ranked_files p ON p.household_id = n.household_id AND p.newest = 2
  WHERE n.newest = 1
)"""
CONTENT = "txn_ts, merchant, category, account, statement, amount, notes, tags"
SNAPSHOT_DIFF = over_ledger(f"""
  SELECT household_id, CASE WHEN sum(d) > 0 THEN 'added' ELSE 'removed' END AS change, {CONTENT},
    CAST(abs(sum(d)) AS BIGINT) AS copies
  FROM (
    SELECT t.household_id, {CONTENT}, 1 AS d FROM typed t JOIN pair ON t.export_id = pair.new_id
    UNION ALL
    SELECT t.household_id, {CONTENT}, -1 AS d FROM typed t JOIN pair ON t.export_id = pair.prev_id)
  GROUP BY household_id, {CONTENT} HAVING sum(d) <> 0
""", FILE_PAIRS)
LATE_POSTINGS = over_ledger("""
  SELECT d.household_id, d.export_id, d.line_no, pair.prev_id AS prev_export_id, d.txn_ts, d.merchant, d.amount,
    CAST(date_diff('day', CAST(d.txn_ts AS DATE), CAST(pf.modified_ts AS DATE)) AS INTEGER) AS lag_days
  FROM dedup d JOIN pair ON d.export_id = pair.new_id
  JOIN export_files pf ON pf.export_id = pair.prev_id JOIN export_files nf ON nf.export_id = pair.new_id
  WHERE d.txn_ts IS NOT NULL AND d.txn_ts < pf.modified_ts
    AND NOT EXISTS (
      SELECT 1 FROM typed p WHERE p.export_id = pair.prev_id
        AND p.txn_ts IS NOT DISTINCT FROM d.txn_ts AND p.merchant IS NOT DISTINCT FROM d.merchant
        AND p.amount IS NOT DISTINCT FROM d.amount AND p.account IS NOT DISTINCT FROM d.account
        AND (NOT (coalesce(list_contains(nf.header, 'Original Statement'), false)
                  AND coalesce(list_contains(pf.header, 'Original Statement'), false))
             OR p.statement IS NOT DISTINCT FROM d.statement))
""", FILE_PAIRS)
EXPORT_VALIDATION = over_ledger("""
  SELECT f.export_id, f.household_id,
    coalesce(v.lines, 0) AS lines, coalesce(v.bad_dates, 0) AS bad_dates, coalesce(v.missing_dates, 0) AS missing_dates,
    coalesce(v.bad_amounts, 0) AS bad_amounts, coalesce(v.missing_amounts, 0) AS missing_amounts,
    coalesce(v.missing_merchant, 0) AS missing_merchant, coalesce(v.missing_account, 0) AS missing_account,
    coalesce(r.raw_rows, 0) - coalesce(v.lines, 0) AS repeated_lines,
    coalesce(list_contains(f.header, 'Original Statement'), false) AS has_statement,
    f.qualifies, coalesce(v.bad_dates, 0) = 0 AS strict_ok
  FROM qual f
  LEFT JOIN (
    SELECT export_id, count(*) AS lines,
      count(*) FILTER (WHERE date_text IS NOT NULL AND txn_ts IS NULL) AS bad_dates,
      count(*) FILTER (WHERE date_text IS NULL) AS missing_dates,
      count(*) FILTER (WHERE amount_text IS NOT NULL AND amount IS NULL) AS bad_amounts,
      count(*) FILTER (WHERE amount_text IS NULL) AS missing_amounts,
      count(*) FILTER (WHERE merchant IS NULL) AS missing_merchant,
      count(*) FILTER (WHERE account IS NULL) AS missing_account
    FROM typed GROUP BY export_id) v ON v.export_id = f.export_id
  LEFT JOIN (SELECT export_id, count(*) AS raw_rows FROM export_lines GROUP BY export_id) r ON r.export_id = f.export_id
""")


def _step(name: str) -> str:
    """The text of one named step of the ledger SQL, up to its closing line."""
    start = LEDGER_STEPS.index(f"{name} AS (")
    return LEDGER_STEPS[start : LEDGER_STEPS.index("\n),", start) + 3]


# The same steps with every qualifying file as a snapshot of its own.
HISTORY_STEPS = LEDGER_STEPS.replace(
    _step("snap"), "snap AS (\n  SELECT household_id, export_id, header FROM qual WHERE qualifies\n),"
)
RESTATED_MONTHS = HISTORY_STEPS + f"""
, ms AS (
  SELECT household_id, export_id, month,
    CAST(coalesce(sum(CASE WHEN {SPEND} THEN spend END), 0) AS DECIMAL(18,2)) AS expenses,
    CAST(coalesce(sum(CASE WHEN flow = 'income' THEN amount END), 0) AS DECIMAL(18,2)) AS income,
    CAST(coalesce(sum(CASE WHEN flow = 'transfer_in' THEN amount END), 0) AS DECIMAL(18,2)) AS transfers
  FROM ledger WHERE flow IN ('expense', 'refund', 'income', 'transfer_in')
  GROUP BY household_id, export_id, month
),
seq AS (
  SELECT household_id, export_id,
    row_number() OVER (PARTITION BY household_id ORDER BY modified_ts, file_path, export_id) AS n
  FROM qual WHERE qualifies
),
pairs AS (
  SELECT a.household_id, a.export_id AS prev_export_id, b.export_id
  FROM seq a JOIN seq b ON b.household_id = a.household_id AND b.n = a.n + 1
),
before AS (
  SELECT p.household_id, p.prev_export_id, p.export_id, m.month, m.expenses, m.income, m.transfers
  FROM pairs p JOIN ms m ON m.export_id = p.prev_export_id
),
after AS (
  SELECT p.household_id, p.prev_export_id, p.export_id, m.month, m.expenses, m.income, m.transfers
  FROM pairs p JOIN ms m ON m.export_id = p.export_id
)
SELECT coalesce(b.household_id, a.household_id) AS household_id,
  coalesce(b.prev_export_id, a.prev_export_id) AS prev_export_id,
  coalesce(b.export_id, a.export_id) AS export_id, coalesce(b.month, a.month) AS month,
  b.expenses AS expenses_before, a.expenses AS expenses_after,
  b.income AS income_before, a.income AS income_after,
  b.transfers AS transfers_before, a.transfers AS transfers_after
FROM before b FULL OUTER JOIN after a
  ON a.prev_export_id = b.prev_export_id AND a.export_id = b.export_id AND a.month = b.month
WHERE b.expenses IS DISTINCT FROM a.expenses OR b.income IS DISTINCT FROM a.income
  OR b.transfers IS DISTINCT FROM a.transfers
"""

# Query name -> reference SQL, for the queries whose whole result SQL states.
REFERENCE_SQL = {
    "classified_ledger": CLASSIFIED_LEDGER,
    "scope_filter": SCOPE_FILTER,
    "category_overrides": CATEGORY_OVERRIDES,
    "expense_categories": EXPENSE_CATEGORIES,
    "internal_transfers": INTERNAL_TRANSFERS,
    "label_inflows": LABEL_INFLOWS,
    "monthly_summary": MONTHLY_SUMMARY,
    "category_totals": CATEGORY_TOTALS,
    "category_rank": CATEGORY_RANK,
    "category_by_month": CATEGORY_BY_MONTH,
    "income_by_source": INCOME_BY_SOURCE,
    "income_by_month": INCOME_BY_MONTH,
    "expense_list": EXPENSE_LIST,
    "income_list": INCOME_LIST,
    "active_months": ACTIVE_MONTHS,
    "latest_month": LATEST_MONTH,
    "completed_months": COMPLETED_MONTHS,
    "monthly_net": MONTHLY_NET,
    "flow_cube": FLOW_CUBE,
    "merchant_cube": MERCHANT_CUBE,
    "ledger_reconciliation": LEDGER_RECONCILIATION,
    "category_domain": CATEGORY_DOMAIN,
    "top_merchants": TOP_MERCHANTS,
    "percent_of_leader": PERCENT_OF_LEADER,
    "period_categories": PERIOD_CATEGORIES,
    "period_income": PERIOD_INCOME,
    "dense_series": DENSE_SERIES,
    "active_month_average": ACTIVE_MONTH_AVERAGE,
    "search_transactions": SEARCH_TRANSACTIONS,
    "selection_totals": SELECTION_TOTALS,
    "drill_down_category": DRILL_DOWN_CATEGORY,
    "drill_down_merchant": DRILL_DOWN_MERCHANT,
    "drill_down_month": DRILL_DOWN_MONTH,
    "transaction_page": TRANSACTION_PAGE,
    "income_drill_down": INCOME_DRILL_DOWN,
    "income_drill_down_by_month": INCOME_DRILL_DOWN_BY_MONTH,
    "transaction_search_page": TRANSACTION_SEARCH_PAGE,
    "refund_matches": REFUND_MATCHES,
    "latest_snapshot": LATEST_SNAPSHOT,
    "dedup_first": DEDUP_FIRST,
    "override_chain_table": OVERRIDE_CHAIN_TABLE,
    "override_counts": OVERRIDE_COUNTS,
    "missing_accounts": MISSING_ACCOUNTS,
    "stage_counts": STAGE_COUNTS,
    "check_run": CHECK_RUN,
    "cashflow_kpis": CASHFLOW_KPIS,
    "monthly_vs_average": MONTHLY_VS_AVERAGE,
    "top_trend_categories": TOP_TREND_CATEGORIES,
    "category_trend_series": CATEGORY_TREND_SERIES,
    "top_income_series": TOP_INCOME_SERIES,
    "income_trend_series": INCOME_TREND_SERIES,
    "parse_dates": PARSE_DATES,
    "coerce_amounts": COERCE_AMOUNTS,
    "snapshot_diff": SNAPSHOT_DIFF,
    "late_postings": LATE_POSTINGS,
    "export_validation": EXPORT_VALIDATION,
    "restated_months": RESTATED_MONTHS,
}
