"""Composite jobs: cleaning, the KPI report, chart tables and the refresh run."""
