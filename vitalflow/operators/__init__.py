"""DataFrame operators: cleaning, change logs, interval joins, reports, privacy and audits."""
