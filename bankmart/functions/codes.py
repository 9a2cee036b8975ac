"""Code tables of the bank's extracts: raw Czech code to English label.

Matching is exact: case and blanks count. The fallback for a value outside a
table differs per column and is part of the meaning (``unknown``, the empty
string, or null).
"""

# Statement frequency of an account; anything else decodes to 'unknown'.
STATEMENT_FREQUENCY = {
    "POPLATEK MESICNE": "monthly issuance",
    "POPLATEK TYDNE": "weekly issuance",
    "POPLATEK PO OBRATU": "issuance after transaction",
}
STATEMENT_FREQUENCY_FALLBACK = "unknown"

# Loan status; anything else, lower case included, decodes to null.
LOAN_STATUS = {
    "A": "contract finished, no problems",
    "B": "contract finished, loan not payed",
    "C": "running contract, OK so far",
    "D": "running contract, client in debt",
}
LOAN_STATUS_FALLBACK = None

# Posting direction; anything else (such as 'VYBER') decodes to 'unknown'.
TRANSACTION_TYPES = {
    "PRIJEM": "credit",
    "VYDAJ": "withdrawal",
}
TRANSACTION_TYPE_FALLBACK = "unknown"

# Posting operation; anything else, null included, decodes to 'unknown'.
TRANSACTION_OPERATIONS = {
    "VYBER KARTOU": "credit card withdrawal",
    "VKLAD": "credit in cash",
    "PREVOD Z UCTU": "collection from another bank",
    "VYBER": "withdrawal in cash",
    "PREVOD NA UCET": "remittance to another bank",
}
TRANSACTION_OPERATION_FALLBACK = "unknown"

# Posting purpose; anything else decodes to the empty string. The pension
# label holds a soft hyphen (U+00AD) between 'old' and 'age'.
TRANSACTION_CHARACTERISATIONS = {
    "POJISTNE": "insurance payment",
    "SLUZBY": "payment for statement",
    "UROK": "interest credited",
    "SANKC. UROK": "sanction interest if negative balance",
    "SIPO": "household",
    "DUCHOD": "old\u00adage pension",
    "UVER": "loan payment",
}
TRANSACTION_CHARACTERISATION_FALLBACK = ""

# Link roles of a client to an account.
DISPOSITION_TYPES = ("OWNER", "DISPONENT")
OWNER = "OWNER"
DISPONENT = "DISPONENT"

# Labels the marts test against.
CREDIT = "credit"
WITHDRAWAL = "withdrawal"
UNKNOWN = "unknown"
CARD_WITHDRAWAL = "credit card withdrawal"
REMITTANCE = "remittance to another bank"
RUNNING_STATUSES = (LOAN_STATUS["C"], LOAN_STATUS["D"])
