"""Readers for the raw report tables and the raw '$'-delimited extract files, and the
sinks that write curated tables and result files."""
