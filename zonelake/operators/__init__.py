"""DataFrame-to-DataFrame operators of the ingest, curate, report, governance
and scanning jobs."""
