"""The star schema: loading its tables, building its facts, and the job that does both."""
