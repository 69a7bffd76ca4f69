"""The golden ledger: one invented household whose 28 lines cover every classification branch.

All merchants, accounts and amounts are made up for the tests.
"""

from __future__ import annotations

from tests.builders import NO_STATEMENT_HEADER, export_file, household, inputs, line, transfer_rules

HID = 1
EXPORT = 10
AS_OF = "2026-04-20"

# (Date, Merchant, Category, Account, Original Statement, Amount); line_no is the position from 1.
ROWS = [
    ("2025-12-30", "Green Grocer", "Groceries", "Card", "GG 001", "-40.00"),
    ("2026-01-03", "Green Grocer", "Groceries", "Card", "GG 002", "-60.25"),
    ("1/3/2026", "Green Grocer", "Dining", "Card", "GG 002", "-60.25"),
    ("2026-01-03", "Green Grocer", "Groceries", "Card", "GG 003", "-60.25"),
    ("2026-01-05", "Acme Home Loans", "Loan Repayment", "Checking", "ACH HOME", "-1000.00"),
    ("2026-01-06", "Auto Finance", "Loan Repayment", "Checking", "ACH AUTO", "-200.00"),
    ("2026-01-07", "ORBIT Card", "Credit Card Payment", "Checking", "CARD PMT", "-500.00"),
    ("2026-01-08", "Other Card", "Credit Card Payment", "Checking", "CARD PMT", "-75.00"),
    ("2026-01-09", "Vault", "Transfer", "Checking", "XFER", "-300.00"),
    ("2026-01-10", "My Bank", "Transfer", "Checking", "to savings", "-150.00"),
    ("2026-01-11", "Peer Pay", "Transfer", "Checking", "", "-25.00"),
    ("2026-01-12", "My Bank", "Balance Adjustments", "Checking", "ADJ", "-9.00"),
    ("2026-01-15", "First Bank Payroll", "Transfer", "Checking", "PAYROLL 1111", "2000.00"),
    ("2026-01-16", "Orbit Card", "Credit Card Payment", "Card", "THANK YOU", "500.00"),
    ("2026-02-02", "Green Grocer", "Groceries", "Card", "GG RETURN", "20.50"),
    ("2026-02-03", 'Cafe "Uno", Inc', "Dining", "Card", "CAFE", "-12.75"),
    ("2026-02-04", "Kiosk", "", "Card", "KIOSK", "-5.00"),
    ("2026-02-15", "First Bank Payroll", "Paychecks", "Checking", "DEPOSIT", "1500.00"),
    ("2026-02-16", "Maple Property Mgmt", "Other Income", "Checking", "RENT", "800.00"),
    ("2026-02-17", "Transfer In", "Transfer", "Checking", "XFER", "100.00"),
    ("2026-02-18", "Transfer In Full", "Transfer", "Checking", "XFER", "50.00"),
    ("2026-04-01", "My Bank", "Interest", "Checking", "INT", "3.10"),
    ("2026-04-15", "Employer", "Paychecks", "Checking", "PAYROLL 2222", "2200.00"),
    ("2026-02-20", "Kiosk", "Dining", "Card", "AUTH", "0.00"),
    ("2026-02-21", "Kiosk", "Dining", "Card", "BAD", "-1,200.00"),
    ("2024-06-01", "Green Grocer", "Groceries", "Card", "GG 000", "-99.00"),
    ("2026-01-20", "Broker", "Fees", "Brokerage", "FEE", "-7.00"),
    ("", "Kiosk", "Dining", "Card", "NO DATE", "-8.00"),
]

FLOWS = {
    "expense": [1, 2, 4, 5, 6, 8, 11, 16, 17],
    "refund": [15],
    "income": [13, 18, 19, 20, 22, 23],
    "transfer_in": [14, 21],
    "transfer_out": [7, 9, 10, 12],
    "ignored": [24, 25],
}


def golden_inputs(spark, header=None, extra_rows=()):
    rows = list(ROWS) + list(extra_rows)
    lines = [line(EXPORT, n, *r[:5], r[5], notes=f"r{n}") for n, r in enumerate(rows, start=1)]
    transfers = transfer_rules(
        HID,
        100,
        always_transfer_category=["Balance Adjustments"],
        card_keyword=["orbit"],
        transfer_merchant=["Vault"],
        statement_keyword=["SAVINGS"],
        inflow_transfer_category=["Transfer", "Credit Card Payment", "Balance Adjustments"],
    )
    return inputs(
        spark,
        households=[household(HID, ["Card", "Checking"], [2025, 2026], "Other Income", "Rental Income")],
        files=[export_file(EXPORT, HID, "transactions.csv", "2026-04-18 09:00:00", header=header)],
        lines=lines,
        overrides=[(200, HID, 10, ["Acme Home Loans", "Beta Mortgage"], "Loan Repayment", "Mortgage")],
        incomes=[
            (300, HID, 1, ["1111", "2222"], None, None, "Salary A"),
            (301, HID, 2, None, "First Bank", None, "Salary B"),
            (302, HID, 3, None, None, "Transfer In", "Salary Other"),
            (303, HID, 4, None, "Property", None, "Rental Income"),
        ],
        transfers=transfers,
    )


__all__ = ["AS_OF", "EXPORT", "FLOWS", "HID", "NO_STATEMENT_HEADER", "ROWS", "golden_inputs"]
