"""DataFrame -> DataFrame operators: cleaning, cohort assembly, summaries, order
statistics, hypothesis tests, linear models and chart data."""
