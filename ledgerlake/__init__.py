"""ledgerlake: a Spark-native engine for multi-account personal-finance ledgers.

Receipts arrive as chat messages and model replies; they are parsed, repaired,
deduplicated and expanded into installment schedules under credit-card billing
rules. Payments, refunds and discounts settle the ledger, and a family of cash,
debt, projection and item-spending reports is computed for every account at once.

Everything is expressed with DataFrames so Catalyst plans the work:

- ``sources``    typed scans, atomic snapshots, message intake and reply parsing
- ``functions``  column expressions (name cleaning, day-first dates, money text)
- ``operators``  ledger views, card rules, schedules, settlement, receipt repair
- ``plans``      reports and whole jobs built from the operators
- ``streaming``  Structured Streaming forms of ingest, settlement and dead letters
"""

__version__ = "0.1.0"
