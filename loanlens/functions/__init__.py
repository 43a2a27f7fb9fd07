"""Reusable Column builders. All are built-in Spark expressions (no Python UDFs), so they
stay inside whole-stage code generation."""
