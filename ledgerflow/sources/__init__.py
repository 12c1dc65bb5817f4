"""Reading inputs and keeping durable tables: Parquet tables, statement CSV folders, JDBC."""
