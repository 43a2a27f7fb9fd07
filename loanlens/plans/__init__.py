"""Named analytical queries, catalog checks, access scoping and the batch runner."""
