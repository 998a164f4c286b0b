"""Data quality checks that detect data loss or corruption in input files, staging and loads."""
