-- Reference SQL (DuckDB) for the steps of the ledger build, written
-- independently of the Spark operators so the two can be compared.  A chain of
-- named steps over the six landed tables (registered as views under their own
-- names): qual (files with their snapshot eligibility), snap (chosen files),
-- typed (distinct typed lines of every file), dedup, scoped, ovr (the override fold,
-- one row per line and rule step, hit marking the rule that fired), lines,
-- flows and ledger (ledger columns plus original_category, is_transfer and
-- rule_id).  Queries append their own steps and a final SELECT.
WITH RECURSIVE
qual AS (
  SELECT f.*,
    coalesce(
      starts_with(f.file_path, '/landing/' || CAST(f.household_id AS VARCHAR) || '/')
      AND length(f.file_path) > length('/landing/' || CAST(f.household_id AS VARCHAR) || '/')
      AND position('/' IN substr(f.file_path, length('/landing/' || CAST(f.household_id AS VARCHAR) || '/') + 1)) = 0
      AND ends_with(f.file_name, '.csv')
      AND contains(lower(f.file_name), 'transaction'),
      false) AS qualifies
  FROM export_files f
),
snap AS (
  SELECT household_id, export_id, header FROM (
    SELECT q.*, row_number() OVER (PARTITION BY household_id ORDER BY modified_ts DESC, file_path DESC, export_id DESC) AS rn
    FROM qual q WHERE qualifies
  ) WHERE rn = 1
),
raw AS (
  SELECT DISTINCT f.household_id, l.export_id, l.line_no,
    CASE WHEN list_contains(f.header, 'Date') THEN l.txn_date END AS d,
    CASE WHEN list_contains(f.header, 'Merchant') THEN l.merchant END AS m,
    CASE WHEN list_contains(f.header, 'Category') THEN l.category END AS c,
    CASE WHEN list_contains(f.header, 'Account') THEN l.account END AS a,
    CASE WHEN list_contains(f.header, 'Original Statement') THEN l.original_statement END AS st,
    CASE WHEN list_contains(f.header, 'Notes') THEN l.notes END AS n,
    CASE WHEN list_contains(f.header, 'Amount') THEN l.amount END AS am,
    CASE WHEN list_contains(f.header, 'Tags') THEN l.tags END AS tg
  FROM export_lines l JOIN export_files f ON f.export_id = l.export_id
),
clean AS (
  SELECT household_id, export_id, line_no,
    regexp_replace(CASE WHEN d = '' OR d IN ('NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE d END, '^\s+|\s+$', '', 'g') AS d,
    CASE WHEN m = '' OR m IN ('NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE m END AS merchant,
    CASE WHEN c = '' OR c IN ('NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE c END AS category,
    CASE WHEN a = '' OR a IN ('NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE a END AS account,
    CASE WHEN st = '' OR st IN ('NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE st END AS statement,
    CASE WHEN n = '' OR n IN ('NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE n END AS notes,
    CASE WHEN tg = '' OR tg IN ('NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE tg END AS tags,
    regexp_replace(CASE WHEN am = '' OR am IN ('NA', 'N/A', 'null', 'NULL', 'None', 'nan', 'NaN') THEN NULL ELSE am END, '^\s+|\s+$', '', 'g') AS am
  FROM raw
),
typed AS (
  SELECT household_id, export_id, line_no, merchant, category, account, statement, notes, tags,
    d AS date_text, am AS amount_text,
    CAST(coalesce(
      CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(d, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(d, '%m/%d/%y') END,
      CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(d, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(d, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN try_strptime(d, '%b %d, %Y') END,
      CASE WHEN regexp_full_match(d, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(d, '%B %d, %Y') END
    ) AS TIMESTAMP) AS txn_ts,
    CASE WHEN regexp_full_match(am, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN
      CASE WHEN contains(lower(am), 'e') THEN try_cast(try_cast(am AS DOUBLE) AS DECIMAL(18,2))
           ELSE try_cast(try_cast(am AS DECIMAL(38,10)) AS DECIMAL(18,2)) END
    END AS amount
  FROM clean
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.*, row_number() OVER (PARTITION BY export_id, txn_ts, merchant, amount, account, statement ORDER BY line_no) AS rn
    FROM typed t WHERE t.export_id IN (SELECT export_id FROM snap)
  ) WHERE rn = 1
),
scoped AS (
  SELECT d.* FROM dedup d JOIN households h ON h.household_id = d.household_id
  WHERE d.txn_ts IS NOT NULL AND d.account IS NOT NULL
    AND list_contains(h.include_years, CAST(year(d.txn_ts) AS INTEGER))
    AND list_contains(h.tracked_accounts, d.account)
),
orules AS (
  SELECT household_id, rule_id, merchants, from_category, to_category,
    row_number() OVER (PARTITION BY household_id ORDER BY priority) AS k
  FROM override_rules
),
ovr AS (
  SELECT household_id, export_id, line_no, merchant, category, 0 AS k, CAST(NULL AS BIGINT) AS rule_id, false AS hit
  FROM scoped
  UNION ALL
  SELECT o.household_id, o.export_id, o.line_no, o.merchant,
    CASE WHEN o.merchant IS NOT NULL AND o.category IS NOT NULL
              AND list_contains(r.merchants, o.merchant) AND o.category = r.from_category
         THEN r.to_category ELSE o.category END,
    o.k + 1,
    r.rule_id,
    coalesce(o.merchant IS NOT NULL AND o.category IS NOT NULL
             AND list_contains(r.merchants, o.merchant) AND o.category = r.from_category, false)
  FROM ovr o JOIN orules r ON r.household_id = o.household_id AND r.k = o.k + 1
),
final_cat AS (
  SELECT export_id, line_no, arg_max(category, k) AS category FROM ovr GROUP BY export_id, line_no
),
lines AS (
  SELECT s.household_id, s.export_id, s.line_no, s.txn_ts, s.merchant, f.category, s.category AS original_category,
    s.account, s.statement, s.amount
  FROM scoped s JOIN final_cat f ON f.export_id = s.export_id AND f.line_no = s.line_no
),
transfers AS (
  SELECT x.export_id, x.line_no,
    EXISTS (SELECT 1 FROM transfer_rules t WHERE t.household_id = x.household_id AND t.kind = 'always_transfer_category' AND t.value = x.category)
    OR (x.category = 'Credit Card Payment' AND EXISTS (SELECT 1 FROM transfer_rules t WHERE t.household_id = x.household_id AND t.kind = 'card_keyword' AND contains(lower(x.merchant), t.value)))
    OR (x.category = 'Transfer' AND (
         EXISTS (SELECT 1 FROM transfer_rules t WHERE t.household_id = x.household_id AND t.kind = 'transfer_merchant' AND t.value = x.merchant)
         OR EXISTS (SELECT 1 FROM transfer_rules t WHERE t.household_id = x.household_id AND t.kind = 'statement_keyword' AND contains(upper(x.statement), t.value))))
    AS is_transfer
  FROM lines x WHERE x.amount < 0
),
spend_cats AS (
  SELECT DISTINCT household_id, export_id, category FROM lines WHERE amount < 0 AND category IS NOT NULL
),
stmt_needles AS (
  SELECT household_id, rule_id, priority, label, unnest(statement_contains) AS needle FROM income_rules
),
rule_hits AS (
  SELECT x.export_id, x.line_no, r.rule_id, r.priority, r.label
  FROM lines x JOIN stmt_needles r ON r.household_id = x.household_id
  WHERE x.amount > 0 AND r.needle IS NOT NULL AND contains(x.statement, r.needle)
  UNION ALL
  SELECT x.export_id, x.line_no, r.rule_id, r.priority, r.label
  FROM lines x JOIN income_rules r ON r.household_id = x.household_id
  WHERE x.amount > 0 AND r.merchant_contains IS NOT NULL AND contains(x.merchant, r.merchant_contains)
  UNION ALL
  SELECT x.export_id, x.line_no, r.rule_id, r.priority, r.label
  FROM lines x JOIN income_rules r ON r.household_id = x.household_id
  WHERE x.amount > 0 AND r.merchant_exact IS NOT NULL AND x.merchant = r.merchant_exact
),
first_rule AS (
  SELECT export_id, line_no, arg_min(rule_id, priority) AS rule_id, arg_min(label, priority) AS label
  FROM rule_hits GROUP BY export_id, line_no
),
flows AS (
  SELECT x.*, coalesce(t.is_transfer, false) AS xfer, fr.rule_id AS matched_rule, fr.label,
    CASE
      WHEN x.amount IS NULL OR x.amount = 0 THEN 'ignored'
      WHEN x.amount < 0 THEN CASE WHEN coalesce(t.is_transfer, false) THEN 'transfer_out' ELSE 'expense' END
      WHEN fr.rule_id IS NOT NULL THEN 'income'
      WHEN EXISTS (SELECT 1 FROM transfer_rules tr WHERE tr.household_id = x.household_id AND tr.kind = 'inflow_transfer_category' AND tr.value = x.category) THEN 'transfer_in'
      WHEN EXISTS (SELECT 1 FROM spend_cats sc WHERE sc.household_id = x.household_id AND sc.export_id = x.export_id AND sc.category = x.category) THEN 'refund'
      ELSE 'income'
    END AS flow
  FROM lines x
  LEFT JOIN transfers t ON t.export_id = x.export_id AND t.line_no = x.line_no
  LEFT JOIN first_rule fr ON fr.export_id = x.export_id AND fr.line_no = x.line_no
),
ledger AS (
  SELECT household_id, export_id, line_no, txn_ts, strftime(txn_ts, '%Y-%m') AS month, merchant, category, account,
    statement, amount, flow,
    CASE WHEN flow IN ('expense', 'refund') THEN -amount END AS spend,
    CASE WHEN flow = 'income' THEN coalesce(label, category, 'Uncategorized') END AS income_source,
    original_category,
    CASE WHEN amount < 0 THEN xfer END AS is_transfer,
    CASE WHEN amount > 0 THEN matched_rule END AS rule_id
  FROM flows
)
