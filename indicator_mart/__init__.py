"""Load monthly indicator spreadsheets into a star schema and report on them with Spark."""
