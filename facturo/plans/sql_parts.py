"""Shared pieces of the SQL statements that state what each job returns.

Each job module ends with statements, written for an embedded SQL engine
(DuckDB) with the tables registered as views under their own names, that
spell out the job's result independently of the Spark code. Tests run the
same folder through a job and through its statement and compare the rows.
The common table expressions they share (pending orders, the parsed
directory, billable classification, numbering, priced items) live here.
Single-node SQL is only a test aid; the jobs themselves never use it.
"""

from __future__ import annotations

ISSUE_PERIOD = "2026-07"
ISSUE_DATE = "2026-07-06"

# Shared definitions, used as common table expressions.
BLANK = "coalesce({c}, '') = ''"
EMAIL_A = r"'^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+\z'"
EMAIL_B = r"'^[A-Za-z0-9.+_-]+@[A-Za-z0-9._-]+\.[a-zA-Z]*\z'"
QTY_COLUMNS = ("qty_a1", "qty_a2", "qty_a3", "qty_sticker", "qty_tshirt")


def qty_ok_sql(c: str) -> str:
    return f"(coalesce({c}, '') = '' OR regexp_matches(trim({c}, ' '), '^[+-]?[0-9]+$'))"


def qty_value_sql(c: str) -> str:
    return f"CASE WHEN coalesce({c}, '') <> '' THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END"


QTY_OK = " AND ".join(qty_ok_sql(c) for c in QTY_COLUMNS)

PENDING = f"""pending AS (
  SELECT *, lower(recipient) AS recipient_key FROM order_ledger
  WHERE entry_type = 'Prestation' AND {BLANK.format(c='receipt_no')}
    AND coalesce(payment, '') NOT IN ('Virement', 'Lydia Pro', 'Chèque')
)"""

STRICT = f"""strict_pending AS (
  SELECT * FROM order_ledger
  WHERE entry_type = 'Prestation' AND {BLANK.format(c='receipt_no')} AND {BLANK.format(c='payment')}
)"""

DIRECTORY = """directory AS (
  SELECT e.key AS org_key,
         json_extract_string(e.value, '$."official name"') AS official_name,
         json_extract_string(e.value, '$.address') AS address,
         json_extract_string(e.value, '$."tresurer first name"') AS treasurer_first_name,
         json_extract_string(e.value, '$."tresurer mail"') AS treasurer_email
  FROM (SELECT unnest(map_entries(CAST(json(body) AS MAP(VARCHAR, JSON)))) AS e FROM directory_files)
)"""

CLASSIFIED = f"""classified AS (
  SELECT p.*,
         CASE WHEN p.client_type = 'Asso' AND d.org_key IS NOT NULL THEN 0
              WHEN p.client_type = 'Inté' AND coalesce(regexp_matches(p.contact, {EMAIL_A}), false) THEN 1
              WHEN p.client_type = 'Exté' AND coalesce(regexp_matches(p.contact, {EMAIL_A}), false) THEN 2
         END AS type_rank,
         ({QTY_OK}) AS quantities_ok,
         d.org_key IS NOT NULL AS known
  FROM pending p LEFT JOIN (SELECT DISTINCT org_key FROM directory) d ON p.recipient_key = d.org_key
),
billable AS (SELECT * FROM classified WHERE type_rank IS NOT NULL),
billed AS (SELECT * FROM billable WHERE quantities_ok)"""

RANKED = """ranked AS (
  SELECT b.*, row_number() OVER (ORDER BY b.first_pos, b.type_rank, b.line) AS rank
  FROM (SELECT *, min(type_rank * 1000000000000 + line) OVER (PARTITION BY recipient_key) AS first_pos
        FROM billed) b
)"""

NUMBERED = f"""hw AS (
  SELECT coalesce(max(CAST(regexp_extract(path, '-([0-9]+)\\.pdf$', 1) AS BIGINT)), 0) AS h
  FROM archive_files WHERE regexp_matches(path, '^factures/{ISSUE_PERIOD}/[^/]*-[0-9]+\\.pdf$')
),
used AS (SELECT DISTINCT receipt_no FROM order_ledger WHERE receipt_no IS NOT NULL),
cand AS (
  SELECT h + unnest(generate_series(1, (SELECT count(*) FROM billed) + (SELECT count(*) FROM used) + 1)) AS seq
  FROM hw
),
free AS (
  SELECT seq, printf('{ISSUE_PERIOD}-%04d', seq) AS receipt_no,
         row_number() OVER (ORDER BY seq) AS rank
  FROM cand WHERE printf('{ISSUE_PERIOD}-%04d', seq) NOT IN (SELECT receipt_no FROM used)
),
numbered AS (
  SELECT r.line, r.recipient_key, r.type_rank, r.rank, f.seq, f.receipt_no, '{ISSUE_PERIOD}' AS period
  FROM ranked r JOIN free f ON r.rank = f.rank
)"""

ITEMS = """items AS (
  {unions}
),
catalog AS (SELECT item_pos, designation, CAST(unit_price AS DECIMAL(18,2)) AS unit_price FROM price_catalog),
priced AS (
  SELECT i.line, i.item_pos, i.quantity, c.designation, c.unit_price,
         CAST(i.quantity * c.unit_price AS DECIMAL(18,2)) AS line_total
  FROM items i LEFT JOIN catalog c ON i.item_pos = c.item_pos
)""".format(
    unions="\n  UNION ALL\n  ".join(
        f"SELECT line, {pos} AS item_pos, {qty_value_sql(c)} AS quantity FROM {{source}} WHERE coalesce({c}, '') <> ''"
        for pos, c in enumerate(QTY_COLUMNS)
    )
)


def money_sql(x: str) -> str:
    return f"replace(CAST(CAST({x} AS DECIMAL(18,2)) AS VARCHAR), '.', ',') || '€'"


def setting_sql(key: str) -> str:
    return f"(SELECT setting_value FROM issuer_settings WHERE setting_key = '{key}')"


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


def items_cte(source: str) -> str:
    return ITEMS.replace("{source}", source)


TOP = """top AS (
  SELECT client_type, CAST(place AS INTEGER) AS place, recipient, n_orders FROM (
    SELECT client_type, recipient, count(*) AS n_orders,
           row_number() OVER (PARTITION BY client_type ORDER BY count(*) DESC, min(line)) AS place
    FROM strict_pending WHERE client_type IN ('Asso', 'Inté', 'Exté')
    GROUP BY client_type, recipient
  ) WHERE place <= 5
)"""


ROUTING = """routing AS (
  SELECT k.recipient_key, k.client_type, k.recipient, k.first_type_rank, k.mixed_types,
         CASE WHEN k.last_type_rank = 0 THEN d.treasurer_email ELSE k.last_contact END AS "to",
         d.treasurer_first_name, d.official_name, d.address
  FROM (
    SELECT recipient_key,
           arg_min(client_type, type_rank * 1000000000000 + line) AS client_type,
           arg_min(recipient, type_rank * 1000000000000 + line) AS recipient,
           min(type_rank) AS first_type_rank,
           arg_max(contact, type_rank * 1000000000000 + line) AS last_contact,
           arg_max(type_rank, type_rank * 1000000000000 + line) AS last_type_rank,
           count(DISTINCT type_rank) > 1 AS mixed_types
    FROM billable GROUP BY recipient_key
  ) k LEFT JOIN directory d ON k.recipient_key = d.org_key
)"""


SERVICES = f"""services AS (SELECT * FROM order_ledger WHERE entry_type = 'Prestation' AND {QTY_OK})"""


AMOUNTS = """amounts AS (
  SELECT s.line, s.total_text, CAST(coalesce(sum(p.line_total), 0) AS DECIMAL(18,2)) AS amount
  FROM services s LEFT JOIN priced p ON s.line = p.line GROUP BY s.line, s.total_text
)"""


MONTHS_SQL = "['janv.', 'févr.', 'mars', 'avr.', 'mai', 'juin', 'juil.', 'août', 'sept.', 'oct.', 'nov.', 'déc.']"


def date_label_sql(d: str) -> str:
    return f"CAST(day({d}) AS VARCHAR) || ' ' || {MONTHS_SQL}[month({d})] || ' ' || CAST(year({d}) AS VARCHAR)"


GRID_HEADERS = """headers AS (
  SELECT s.sheet_id, h.header, CAST(list_position(g.cells, h.header) - 1 AS INTEGER) AS position
  FROM (SELECT DISTINCT sheet_id FROM ledger_grid) s
  CROSS JOIN (SELECT unnest(['Date', 'Type', 'Inté / Exté', 'Bénéficiaire', 'Contact eventuel', 'Description',
                             'A1', 'A2', 'A3', 'Sticker', 'T-shirt', 'Prix total', '№ facture', 'Encaissement'])
              AS header) h
  LEFT JOIN (SELECT DISTINCT sheet_id, cells FROM ledger_grid WHERE line = 2) g ON g.sheet_id = s.sheet_id
)"""


# The item table of each billed order, one row of five cells per table row.
TABLE_ROWS = f"""table_rows AS (
  SELECT line, 0 AS row_no, ['Qté', 'Désignation', 'Prix unitaire', 'TVA', 'Tot. ligne'] AS cells FROM billed
  UNION ALL
  SELECT line, row_number() OVER (PARTITION BY line ORDER BY item_pos) AS row_no,
         [CAST(quantity AS VARCHAR), designation, {money_sql('unit_price')} || ' HT', 'Non applicable',
          {money_sql('line_total')} || ' TTC'] FROM priced
  UNION ALL
  SELECT b.line, (SELECT count(*) FROM priced p WHERE p.line = b.line) + k AS row_no, ['', '', '', '', '']
  FROM billed b, (SELECT unnest([1, 2]) AS k)
  UNION ALL
  SELECT b.line, (SELECT count(*) FROM priced p WHERE p.line = b.line) + 3 AS row_no,
         ['', '', '', 'Net à payer', b.total_text || ' TTC']
  FROM billed b
)"""


# The bill-to text of each billed order, from its client's first order.
BILL_TO = """bill_to AS (
SELECT b.line,
  CASE WHEN r.first_type_rank = 0 THEN coalesce(r.official_name, '') || chr(10) || coalesce(r.address, '')
       ELSE r.recipient END AS bill_to
FROM billed b JOIN routing r ON b.recipient_key IS NOT DISTINCT FROM r.recipient_key
)"""


# The message text of each billed client.
BODIES = f"""bodies AS (
SELECT o.recipient_key,
  CASE r.client_type
    WHEN 'Asso' THEN CASE WHEN r.mixed_types OR coalesce(r.treasurer_first_name, '') = '' THEN 'Hello,'
                          ELSE 'Hello ' || r.treasurer_first_name || ',' END
    WHEN 'Exté' THEN 'Bonjour,' ELSE 'Hello,' END
  || chr(10) || chr(10) || CAST(o.n AS VARCHAR) || ' prestation(s) ont été réalisées par '
  || CASE r.client_type
       WHEN 'Asso' THEN {setting_sql('short_name')} || ' pour l''association ' || coalesce(r.recipient, '')
       WHEN 'Exté' THEN {setting_sql('long_name')} || ' pour ' || coalesce(r.recipient, '')
       ELSE {setting_sql('short_name')} || ' pour toi' END
  || ' :' || chr(10) || o.lines
  || CASE WHEN r.client_type = 'Exté' THEN chr(10) || 'Vous trouverez ' ELSE chr(10) || 'Tu trouveras ' END
  || 'en pièces jointes les factures correspondantes.' || chr(10)
  || 'Merci de confirmer le paiement de ces facture(s) en répondant à ce mail.' || chr(10) || chr(10)
  || 'Bonne journée,' || chr(10) || {setting_sql('treasurer_1')} || chr(10) || 'Trésorier de '
  || {setting_sql('short_name')} || chr(10) || {setting_sql('treasurer_phone')} AS body
FROM (
  SELECT recipient_key, count(*) AS n,
         string_agg('- ' || coalesce(order_date, '') || ' : ' || coalesce(description, '') || ', '
                    || coalesce(total_text, '') || chr(10), '' ORDER BY type_rank, line) AS lines
  FROM billed GROUP BY recipient_key
) o JOIN routing r ON o.recipient_key IS NOT DISTINCT FROM r.recipient_key
)"""
