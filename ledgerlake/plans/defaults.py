"""Default report parameters used when a job is run without arguments.

The ledger is a snapshot taken on 2026-04-15: cash reports look at the last full
month before it (which still holds pending and overdue rows), item reports at the
same purchase month, and year reports at the last
complete year.
"""

import datetime as dt

AS_OF = dt.date(2026, 4, 15)
CASH_MONTH = dt.date(2026, 3, 1)
PURCHASE_MONTH = dt.date(2026, 3, 1)
YEAR = 2025
CARD = "Banco Aurora Platina"
