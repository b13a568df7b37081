"""Shared DuckDB SQL fragments for the reference SQL of the queries.

The reference SQL restates each query's definition row by row over the source
tables (registered as views under their own names); tests run it in DuckDB and
compare with the Spark jobs, which compute the same results another way
(aggregating per account before joining, salting hot keys, and so on).
"""

from __future__ import annotations

from bankstar.functions.dates import parse_date_key_sql


def pd(col: str) -> str:
    """Decoded packed date key, as DuckDB SQL."""
    return f"({parse_date_key_sql(col)})"


def age(col: str) -> str:
    """Client age in 2025 from the first two digits of the birth number."""
    return (f"(CASE WHEN {col} IS NULL OR {col} < 10 THEN 0 ELSE 2025 - (CASE WHEN "
            f"CAST(substr(CAST({col} AS VARCHAR), 1, 2) AS INTEGER) <= 25 THEN 2000 ELSE 1900 END"
            f" + CAST(substr(CAST({col} AS VARCHAR), 1, 2) AS INTEGER)) END)")


def score(col: str) -> str:
    return (f"(CASE {col} WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 "
            f"WHEN 'D' THEN 3 END)")


CTES = f"""
dtrans AS (SELECT DISTINCT trans_id, account_id, date, type, operation, amount, balance,
           k_symbol, bank, account FROM trans),
dloan AS (SELECT DISTINCT loan_id, account_id, date, amount, duration, payments, status FROM loan),
dcard AS (SELECT DISTINCT card_id, disp_id, type, issued FROM card),
fh AS (SELECT DISTINCT ON (account_id) account_id, disp_id, client_id, type FROM disp
       ORDER BY account_id, disp_id),
bridge AS (SELECT a.account_id, a.district_id, fh.client_id, fh.disp_id, c.card_id
           FROM account a JOIN fh ON fh.account_id = a.account_id
           LEFT JOIN dcard c ON c.disp_id = fh.disp_id),
fact_trans AS (SELECT t.trans_id, t.account_id, t.date, t.type, t.operation, t.amount, t.balance,
               t.k_symbol, t.bank, t.account, b.district_id, b.client_id, b.disp_id, b.card_id
               FROM dtrans t JOIN bridge b ON b.account_id = t.account_id),
fact_loan AS (SELECT l.loan_id, l.account_id, l.date, l.amount, l.duration, l.payments, l.status,
              b.district_id, b.client_id, b.disp_id, b.card_id
              FROM dloan l JOIN bridge b ON b.account_id = l.account_id),
days AS (SELECT {pd('date')} AS d FROM account UNION ALL SELECT {pd('date')} FROM loan
         UNION ALL SELECT {pd('date')} FROM trans),
bounds AS (SELECT min(d) AS first_day, max(d) AS last_day FROM days),
dim_date AS (SELECT CAST((year(x) % 100) * 10000 + month(x) * 100 + day(x) AS INTEGER) AS date,
             x AS date_full, CAST(year(x) AS INTEGER) AS year, CAST(quarter(x) AS INTEGER) AS quarter,
             CAST(month(x) AS INTEGER) AS month, CAST(day(x) AS INTEGER) AS day
             FROM (SELECT CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP),
                   CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS x FROM bounds
                   WHERE first_day IS NOT NULL)),
ddistrict AS (SELECT A1 AS district_id, A2 AS district_name, A3 AS region FROM district),
client_age AS (SELECT client_id, CAST({age('birth_number')} AS INTEGER) AS age FROM client),
trans_enriched AS (
  SELECT f.trans_id, f.card_id, f.client_id, f.account_id, f.amount, f.balance,
         f.date AS trans_date, dd.date_full, dd.year, a.date AS account_date, a.frequency,
         f.district_id AS trans_district, a.district_id AS account_district,
         d.district_name, d.region, ca.age AS client_age
  FROM fact_trans f JOIN client_age ca ON ca.client_id = f.client_id
  JOIN account a ON a.account_id = f.account_id
  JOIN ddistrict d ON d.district_id = f.district_id
  JOIN dim_date dd ON dd.date = f.date),
client_trans_stats AS (
  SELECT client_id, count(amount) AS total_transactions,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_amount,
         CAST(sum(balance) AS DOUBLE) / count(balance) AS avg_balance
  FROM fact_trans GROUP BY client_id),
client_loan_stats AS (
  SELECT client_id, 1 AS has_loan, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_loan_amount
  FROM fact_loan GROUP BY client_id),
client_cards AS (
  SELECT DISTINCT client_id, card_id FROM (
    SELECT client_id, card_id FROM fact_trans UNION ALL SELECT client_id, card_id FROM fact_loan)
  WHERE client_id IS NOT NULL AND card_id IS NOT NULL),
client_card_flag AS (SELECT DISTINCT client_id, 1 AS has_card FROM client_cards),
client_features AS (
  SELECT c.client_id, ca.age, coalesce(t.total_transactions, 0) AS total_transactions,
         coalesce(t.avg_transaction_amount, 0) AS avg_transaction_amount,
         coalesce(t.avg_balance, 0) AS avg_balance, coalesce(l.has_loan, 0) AS has_loan,
         coalesce(l.avg_loan_amount, 0) AS avg_loan_amount, coalesce(k.has_card, 0) AS has_card
  FROM client c JOIN client_age ca ON ca.client_id = c.client_id
  LEFT JOIN client_trans_stats t ON t.client_id = c.client_id
  LEFT JOIN client_loan_stats l ON l.client_id = c.client_id
  LEFT JOIN client_card_flag k ON k.client_id = c.client_id),
client_loan_status AS (
  SELECT client_id, 1 AS has_loan, avg({score('status')}) AS loan_status
  FROM fact_loan GROUP BY client_id),
client_year_activity AS (
  SELECT client_id, year, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS trans_amount,
         count(*) AS trans_count, CAST(sum(balance) AS DOUBLE) / count(balance) AS balance,
         arg_max(frequency, (date_full, trans_id)) FILTER (WHERE frequency IS NOT NULL) AS frequency,
         arg_min(district_name, (date_full, trans_id)) FILTER (WHERE district_name IS NOT NULL)
           AS district_name,
         arg_min(client_age, (date_full, trans_id)) FILTER (WHERE client_age IS NOT NULL) AS client_age
  FROM trans_enriched GROUP BY client_id, year),
region_labels AS (
  SELECT c.client_id, d.A3 AS label FROM client c JOIN district d ON d.A1 = c.district_id)
"""


def with_ctes(body: str) -> str:
    """A full query: the shared CTEs followed by ``body``."""
    return "WITH " + CTES.strip() + "\n" + body.strip() + "\n"


def grid(inp: str, label: str, value_sql: str, out_value: str, cast: str, fill: str) -> str:
    """Long form of a pivot: every occurring label x every occurring year.

    ``inp`` is a SELECT with columns label, year and v.
    """
    return with_ctes(f"""
, inp AS ({inp}),
labels AS (SELECT DISTINCT {label} FROM inp),
years AS (SELECT DISTINCT year FROM inp),
cells AS (SELECT {label}, year, {value_sql} AS v FROM inp GROUP BY {label}, year)
SELECT l.{label}, CAST(y.year AS INTEGER) AS year, CAST(coalesce(c.v, {fill}) AS {cast}) AS {out_value}
FROM labels l CROSS JOIN years y LEFT JOIN cells c ON c.{label} = l.{label} AND c.year = y.year
""")
