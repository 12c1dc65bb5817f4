"""ledgerflow: bank-statement exports to one clean, audited transaction ledger on Spark.

Statement CSV files in two layouts are read, conformed to one all-text landing
schema, masked and tagged; landed batches are typed strictly, de-duplicated on
the business key, matched against the stored ledger, appended with rising ids
and one audit row per load. Every step is a DataFrame operator built from
Spark's own functions, so Catalyst plans the work and the cluster does it.
"""

__all__ = ["schemas", "session"]
