"""Jobs over a folder of tables: report runs, backfills, intake, analytics,
SQL templates and run storage."""
