"""DataFrame operators shared by the jobs and reports.

All are designed for data skew: a single bus, station or event may account for a third of all rows.
"""
