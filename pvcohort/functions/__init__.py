"""Column-level building blocks: code normalisation, number parsing, unit conversion and
probability functions.  All of them return `Column` expressions evaluated inside Spark."""
