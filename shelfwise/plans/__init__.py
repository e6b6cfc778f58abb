"""End-to-end batch jobs, each a function of (spark, table folder), and the
expected-result SQL used to test the exact ones."""
