"""Machine learning counterparts of the rule-based reports.

Each forecast uses only data from before a cutoff date and is returned alongside the actuals,
so that its accuracy can be measured.
"""
