"""End-to-end jobs: validation, search, importance, export and scoring."""
