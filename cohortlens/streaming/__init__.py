"""The live side: feed ingest, hourly totals and the overage alerts."""
