"""Readers for the input tables (Parquet, CSV releases) and sinks that replace their targets."""
