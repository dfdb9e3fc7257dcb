"""Structured Streaming jobs: the cohort, its nausea rates and top reaction terms kept
current as report lines arrive, and extract lines parsed as they land."""
