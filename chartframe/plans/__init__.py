"""Multi-step jobs: generated SQL, table ingest, batch upserts and the two apps end to end."""
