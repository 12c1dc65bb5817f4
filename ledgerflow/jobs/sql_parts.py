"""SQL building blocks shared by the result SQL of the jobs (DuckDB dialect)."""

from __future__ import annotations


def date_sql(c: str) -> str:
    """The accepted day-first and ISO date forms, NULL for anything else."""
    def dmy(sep: str) -> str:
        parts = [f"CAST(split_part({c}, '{sep}', {i}) AS INTEGER)" for i in (3, 2, 1)]
        return f"try(make_date({', '.join(parts)}))"
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN {dmy('/')} "
            f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN {dmy('-')} "
            f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS DATE) END")


def money_sql(c: str) -> str:
    """Strict amount text to DECIMAL(19,2); NULL for '' or malformed text."""
    return (f"CASE WHEN regexp_full_match({c}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') "
            f"THEN try_cast(trim({c}) AS DECIMAL(19,2)) END")


def money_ok_sql(c: str) -> str:
    return f"({c} = '' OR ({money_sql(c)}) IS NOT NULL)"


def upper_sql(c: str) -> str:
    """Full upper-case mapping as Spark applies it for the letters in statements ('ß' to 'SS')."""
    return f"upper(replace({c}, 'ß', 'SS'))"


TYPED_CTE = f"""
typed_all AS (
  SELECT batch_id,
         {date_sql('transactiondate')} AS transactiondate,
         NULLIF(narration, '') AS narration,
         {money_sql("NULLIF(debit, '')")} AS debit,
         {money_sql("NULLIF(credit, '')")} AS credit,
         {money_sql("NULLIF(balance, '')")} AS balance,
         NULLIF(sourcefile, '') AS sourcefile,
         NULLIF(source, '') AS source,
         (({date_sql('transactiondate')}) IS NOT NULL AND {money_ok_sql('debit')}
          AND {money_ok_sql('credit')} AND {money_ok_sql('balance')}) AS row_ok
  FROM landed_txns),
ok_batches AS (SELECT batch_id FROM typed_all GROUP BY batch_id HAVING bool_and(row_ok)),
typed AS (
  SELECT batch_id, transactiondate, narration, debit, credit, balance, sourcefile, source
  FROM typed_all WHERE batch_id IN (SELECT batch_id FROM ok_batches))"""

SURVIVORS_CTE = TYPED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, transactiondate, narration, debit, credit, balance
                               ORDER BY sourcefile DESC NULLS FIRST, source ASC NULLS FIRST) AS rn
  FROM typed),
survivors AS (
  SELECT batch_id, transactiondate, narration, debit, credit, balance, sourcefile, source
  FROM ranked WHERE rn = 1)"""


def sentinel_match(left: str, right: str) -> str:
    """Key equality with NULL replaced by the match stand-ins on both sides."""
    return (f"COALESCE({left}.transactiondate, DATE '2100-12-31') = COALESCE({right}.transactiondate, DATE '2100-12-31')"
            f" AND COALESCE({left}.narration, '') = COALESCE({right}.narration, '')"
            f" AND COALESCE({left}.debit, 0) = COALESCE({right}.debit, 0)"
            f" AND COALESCE({left}.credit, 0) = COALESCE({right}.credit, 0)"
            f" AND COALESCE({left}.balance, 0) = COALESCE({right}.balance, 0)")
