"""Domain constants of the monthly customer panel.

Every job takes a :class:`PanelSpec`; the bank panel is the default preset.  Keeping the
constants in one frozen object lets a team re-point the pipeline at another panel (other
months, other money fields) without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The sixteen money fields of the panel, in table order.
MONEY_FIELDS = (
    "SavingAccount_Balance_FirstDate",
    "SavingAccount_Balance_LastDate",
    "SavingAccount_Balance_Average",
    "SavingAccount_Salary_Payment_Amount",
    "SavingAccount_Transfer_In_Amount",
    "SavingAccount_ATM_Extraction_Amount",
    "SavingAccount_Service_Payment_Amount",
    "SavingAccount_CreditCard_Payment_Amount",
    "SavingAccount_Transfer_Out_Amount",
    "SavingAccount_DebitCard_Spend_Amount",
    "SavingAccount_Total_Amount",
    "SavingAccount_Credits_Amounts",
    "SavingAccount_Debits_Amounts",
    "CreditCard_Balance_ARG",
    "CreditCard_Total_Limit",
    "CreditCard_Total_Spending",
)

# Floors applied before capping: the average balance is floored at 150, every other field at 0.
MONEY_FLOORS = {name: (150.0 if name == "SavingAccount_Balance_Average" else 0.0) for name in MONEY_FIELDS}

# Age-band labels and their ordinal codes (lower bound and upper bound of the band, run together).
AGE_GROUP_ORDINALS = {
    "Menor a 18 años": 1800,
    "Entre 18 y 29 años": 1829,
    "Entre 30 y 39 años": 3039,
    "Entre 40 y 49 años": 4049,
    "Entre 50 y 59 años": 5059,
    "Entre 60 y 64 años": 6064,
    "Entre 65 y 69 años": 6569,
    "Mayor a 70 años": 7000,
}

# Insurance flags counted into Active_Insurances.
INSURANCE_FIELDS = (
    "Insurance_Life",
    "Insurance_Home",
    "Insurance_Accidents",
    "Insurance_Mobile",
    "Insurance_ATM",
    "Insurance_Unemployment",
)

# Product flags counted into Active_Products; the derived insurance flag counts as a product.
PRODUCT_FIELDS = (
    "Loan_Active",
    "Mortgage_Active",
    "CreditCard_Active",
    "SavingAccount_Active_ARG",
    "SavingAccount_Active_DOLLAR",
    "DebitCard_Active",
    "Active_Insurance",
)

# Attributes taken from the anchor-month snapshot for the identity features.
IDENTITY_COLUMNS = (
    "client_id",
    "Month",
    "First_product_dt",
    "Last_product_dt",
    "CreditCard_Premium",
    "CreditCard_CoBranding",
    "CreditCard_Active",
    "Loan_Active",
    "Mortgage_Active",
    "SavingAccount_Active_ARG_Salary",
    "SavingAccount_Active_ARG",
    "SavingAccount_Active_DOLLAR",
    "DebitCard_Active",
    "Investment_Active",
    "Insurance_Life",
    "Insurance_Home",
    "Insurance_Accidents",
    "Insurance_Mobile",
    "Insurance_ATM",
    "Insurance_Unemployment",
    "Sex",
    "Client_Age_grp",
    "Mobile",
    "Email",
    "Region",
    "CreditCard_Product",
)

# Activity families with fixed membership (the panel's Operations, Transactions and Payments).
OPERATION_FIELDS = (
    "Operations_ATM",
    "Operations_Branch",
    "Operations_Homebanking",
    "Operations_Mobile",
    "Operations_Phone",
)
TRANSACTION_FIELDS = (
    "SavingAccount_Debits_Transactions",
    "SavingAccount_Credits_Transactions",
    "SavingAccount_Transfer_Transactions",
)
PAYMENT_FIELDS = (
    "SavingAccount_Salary_Payment_Amount",
    "SavingAccount_Service_Payment_Amount",
    "SavingAccount_CreditCard_Payment_Amount",
    "CreditCard_Payment_External",
)


# The panel's columns in table order with their Spark SQL types.  The export files carry the
# same columns without the two load-bookkeeping columns (src_row, loaded_at).
_STRING_FLAGS = (
    "First_product_dt", "Last_product_dt", "CreditCard_CoBranding", "Package_Active",
    "Loan_Active", "Mortgage_Active", "CreditCard_Active", "SavingAccount_Active_ARG",
    "SavingAccount_Active_DOLLAR", "DebitCard_Active", *INSURANCE_FIELDS, "CreditCard_Premium",
    "SavingAccount_Active_ARG_Salary", "Investment_Active", "Mobile", "Email", "Sex",
    "Client_Age_grp", "Region", "CreditCard_Product",
)
PANEL_COLUMNS = (
    ("client_id", "bigint"), ("Month", "date"), ("src_row", "bigint"), ("loaded_at", "timestamp"),
    ("Target", "bigint"),
    *[(c, "string") for c in _STRING_FLAGS],
    *[(c, "bigint") for c in OPERATION_FIELDS],
    ("SavingAccount_Debits_Transactions", "double"),
    ("SavingAccount_Credits_Transactions", "bigint"),
    ("SavingAccount_Transfer_Transactions", "bigint"),
    ("CreditCard_Payment_External", "double"),
    *[(c, "double") for c in MONEY_FIELDS],
)
EXPORT_COLUMNS = tuple((c, t) for c, t in PANEL_COLUMNS if c not in ("src_row", "loaded_at"))


def add_months(day: dt.date, n: int) -> dt.date:
    """First-of-month arithmetic on Python dates."""
    k = day.year * 12 + day.month - 1 + n
    return dt.date(k // 12, k % 12 + 1, 1)


@dataclass(frozen=True)
class PanelSpec:
    """Keys, time frame and column families of a monthly entity panel.

    The time frame is ``train`` months ending at ``anchor``, then ``lead`` months that are
    ignored, then ``predict`` months that carry the label.
    """

    entity: str = "client_id"
    period: str = "Month"
    order: str = "src_row"
    label: str = "Target"
    first_month: dt.date = dt.date(2018, 8, 1)
    anchor: dt.date = dt.date(2019, 1, 1)
    lead: int = 1
    predict: int = 2
    money_fields: tuple = MONEY_FIELDS
    money_floors: dict = field(default_factory=lambda: dict(MONEY_FLOORS))
    sigmas: float = 3.0
    repair_period: dt.date = dt.date(2019, 3, 1)

    @property
    def months(self) -> list[dt.date]:
        """Every panel month from the first month to the last prediction month."""
        out, m = [], self.first_month
        while m <= self.last_month:
            out.append(m)
            m = add_months(m, 1)
        return out

    @property
    def n_months(self) -> int:
        return len(self.months)

    @property
    def training_months(self) -> list[dt.date]:
        return [m for m in self.months if m <= self.anchor]

    @property
    def lead_months(self) -> list[dt.date]:
        return [add_months(self.anchor, i + 1) for i in range(self.lead)]

    @property
    def prediction_months(self) -> list[dt.date]:
        return [add_months(self.anchor, self.lead + i + 1) for i in range(self.predict)]

    @property
    def last_month(self) -> dt.date:
        return add_months(self.anchor, self.lead + self.predict)


BANK_PANEL = PanelSpec()
