"""Table readers, schemas, raw-file ingest and table layouts."""
