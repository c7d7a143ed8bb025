"""The jobs' logic: ingest, processed state, marts, reports and analyses."""
