"""ledgerlens: risk investigation dossiers for a phone-rental order book, built as Spark jobs.

A dossier describes one rental order: the order and its customer, the instalment plan, collection
calls, approver remarks, every other order of the same person, credit scores, the third-party risk
profile, contacts and logins.  Every function here takes and returns Spark DataFrames, so one
order and the whole order book go through the same plan.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
