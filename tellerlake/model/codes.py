"""Accepted values for the bank's coded columns."""

NATIONALITIES = ("US", "UK", "IN", "BR", "NG", "CN")
MIN_RISK_SCORE = 10
MAX_RISK_SCORE = 94

ACCOUNT_TYPES = ("Savings", "Checking", "Credit Card", "Investment", "Loan")
ACCOUNT_CURRENCIES = ("USD", "EUR", "GBP")
ACTIVE, DORMANT, CLOSED = ACCOUNT_STATUSES = ("Active", "Dormant", "Closed")

# Customer roles on an account, from highest to lowest ownership priority.
ACCOUNT_ROLES = ("Primary Owner", "Joint Owner", "Authorized", "Beneficiary")
CUSTOMER_RELATIONSHIPS = ("Family", "Business Partner", "Close Associate", "Employer")

TRANSACTION_CURRENCIES = ("USD",)
TRANSACTION_TYPES = ("Transfer", "Wire", "Payment", "Deposit", "Withdrawal")
CHANNELS = ("Mobile App", "Internet Banking", "Branch", "ATM", "Third Party")

# Maximum string length, in code points, accepted by downstream systems.
MAX_TEXT_LENGTH = 500
