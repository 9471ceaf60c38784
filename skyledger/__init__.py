"""Load aviation master data with Spark: raw CSV files to silver, quarantine and a current gold table."""
