"""Column names and fixed values of contract transaction downloads.

Transactions come from two downloads of the same system: one selected by
industry code (NAICS), one by product/service code (PSC). Both share the
columns below; readers carry any other column along untouched.
"""

from __future__ import annotations

# Transaction identity: a transaction id plus the time the record last changed.
TXN_KEY = "contract_transaction_unique_key"
MODIFIED = "last_modified_date"

AGENCY = "awarding_agency_name"
RAW_AMOUNT = "total_dollars_obligated"
NAICS = "naics_code"
PSC = "product_or_service_code"
DESCRIPTION = "transaction_description"
FISCAL_YEAR = "action_date_fiscal_year"
BUSINESS_SIZE = "contracting_officers_determination_of_business_size"
SET_ASIDE = "type_of_set_aside"
RECIPIENT_UEI = "recipient_uei"
RECIPIENT_NAME = "recipient_name"
ORG_TYPE = "organizational_type"
SAP = "simplified_procedures_for_certain_commercial_items"
AWARD_TYPE = "award_type"
IDV_TYPE = "idv_type"
IDC_TYPE = "type_of_idc"
PRICING = "type_of_contract_pricing"
PURCHASE_CARD = "purchase_card_as_payment_method"

# The parsed, cleaned dollar amount added by the base builders.
AMOUNT = "amount"
# Which download a row came from: 'naics' or 'psc'.
SOURCE = "source"

# Output measure names shared by the reports.
TOTAL = "total_obligation"
COUNT = "number_of_transactions"

# The 17 columns the reports read.
REPORT_COLUMNS = (
    AGENCY,
    RAW_AMOUNT,
    NAICS,
    PSC,
    DESCRIPTION,
    FISCAL_YEAR,
    BUSINESS_SIZE,
    SET_ASIDE,
    RECIPIENT_UEI,
    RECIPIENT_NAME,
    ORG_TYPE,
    SAP,
    AWARD_TYPE,
    IDV_TYPE,
    IDC_TYPE,
    PRICING,
    PURCHASE_CARD,
)

# Every column of a transaction download, in the NAICS download's order.
TRANSACTION_COLUMNS = (
    TXN_KEY,
    "contract_award_unique_key",
    "award_id_piid",
    "modification_number",
    "action_date",
    FISCAL_YEAR,
    MODIFIED,
    AGENCY,
    "awarding_sub_agency_name",
    RAW_AMOUNT,
    NAICS,
    "naics_description",
    PSC,
    "product_or_service_code_description",
    DESCRIPTION,
    BUSINESS_SIZE,
    SET_ASIDE,
    RECIPIENT_UEI,
    RECIPIENT_NAME,
    ORG_TYPE,
    SAP,
    AWARD_TYPE,
    IDV_TYPE,
    IDC_TYPE,
    PRICING,
    PURCHASE_CARD,
)

# Subaward report columns.
PRIME_UEI = "prime_awardee_uei"
PRIME_NAME = "prime_awardee_name"
SUB_UEI = "subawardee_uei"
SUB_NAME = "subawardee_name"
SUB_AMOUNT = "subaward_amount"
PRIME_OUTLAY = "prime_award_total_outlayed_amount"

# Upper clamp of the dashboard profile: 2^63-1 as a double.
AMOUNT_CAP = float(2**63 - 1)

# Label given to a missing set-aside type (with the full stop).
NO_SET_ASIDE = "NO SET ASIDE USED."

# Simplified-acquisition flag text meaning "not reported".
SAP_NOT_REPORTED = "None"

# Notebook defaults: the fixed departments, the fiscal year and the PSC studied.
FIXED_AGENCIES = (
    "Department of Justice",
    "Department of Veterans Affairs",
    "Department of Health and Human Services",
)
DEFAULT_YEAR = 2024
DEFAULT_PSC = "R401"
SMALL_BUSINESS = "SMALL BUSINESS"
