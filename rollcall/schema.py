"""Column names and sort keys of the monthly lists, and the registry tables built from them."""

KEY = "niu"

# The seven columns of a list, in their published order: name, acronym, taxpayer number, industry,
# tax regime, region and tax office.
COLUMNS = (
    "raison_sociale",
    "sigle",
    "niu",
    "activite_principale",
    "regime",
    "cri",
    "centre_de_rattachement",
)
ATTRIBUTES = tuple(column for column in COLUMNS if column != KEY)

# Row order is significant: it determines id assignment and which row's attributes take precedence. Each
# sort key starts with the period and uniquely identifies a row.
LISTING_ORDER = ("year", "month", "file_id", "row_pos")
WORKBOOK_ORDER = ("year", "month", "feed_id", "file_name", "row_pos")

# The two tables of a registry.
TAXPAYERS, PRESENCE = "taxpayers", "presence"
TAXPAYER_COLUMNS = (
    "niu_id",
    KEY,
    *ATTRIBUTES,
    "last_seen_year",
    "last_seen_month",
    "is_active",
)
