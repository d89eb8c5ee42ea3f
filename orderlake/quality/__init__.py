"""Data quality checks for rejected rows, inconsistencies and late-arriving data."""
