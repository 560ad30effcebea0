"""Shared constants of the document service."""

# Close of the January 2024 reporting period; monitoring and gate jobs look back from it
# unless a caller passes another instant.
DEFAULT_AS_OF = "2024-01-31 00:00:00"

# The catalog and schema shared by every tenant, and the shared extraction prompt.
SHARED_NAMESPACE = "finance_main.fund_docs"
SHARED_PROMPT = "finance_main.fund_docs.fund_doc_extraction"

# Actions that read a governed table, as the audit log names them.
READ_ACTIONS = ("commandSubmit", "getTable", "selectFromTable")

# Jurisdictions a UK/EU analyst or regional reader may see.
ANALYST_JURISDICTIONS = ("UK", "EU")

# Aliases a prompt version can carry.
ALIASES = ("dev", "staging", "production", "production_previous")

# Registry limit on template length, in characters.
MAX_TEMPLATE_CHARS = 100_000

# The nine entity fields the pipeline prompt asks for, in output order.
ENTITY_FIELDS = (
    "doc_type",
    "fund_name",
    "isin",
    "risk_rating",
    "ongoing_charges",
    "doc_date",
    "client_name",
    "jurisdiction",
    "compliance_status",
)

# Texts of 50 characters or fewer are not sent for extraction.
MIN_TEXT_CHARS = 50
