"""Domain rules of the close-out package mailbox, kept as plain data.

Every job takes these as defaults; a caller with different wording passes its
own lists. Values here must stay exactly as written: they are matched against
mail text character for character.
"""

from __future__ import annotations

# Phrases that mark a package header cell, in the order they are tested.
HEADER_PHRASES = (
    "LANDLORD CLOSE OUT PACKAGE",
    "CLOSE OUT PACKAGE",
    "48 HOUR PACKAGE",
    "PACKAGE REVIEW",
    "LIVE REVIEW",
)

# Longest header cell text (upper-cased) still taken as a package header.
HEADER_MAX_CHARS = 80

# Section headings inside a package table; compared upper-cased, never labels.
STOP_LABELS = (
    "ADDITIONAL NOTES",
    "ADDITIONAL PACKAGES REQUIRED",
    "CATEGORY",
    "CLOSE OUT PACKAGE",
    "COP LINKS",
    "DOWNLOAD LINKS",
    "LANDLORD CLOSE OUT PACKAGE",
    "LIVE REVIEW",
    "PACKAGE SUMMARY",
    "PENDING ITEMS",
    "POST MODIFICATION INSPECTION CLOSE OUT PACKAGE",
    "SITE TIMELINES",
    "STATUS",
    "48 HOUR PACKAGE REVIEW",
)

# Inline style of a span that mail templates use to hide tracking codes.
HIDDEN_SPAN_STYLE = r"font-size:\s*(?:0(?:px|pt|%)?|1pt)\b"

# Substrings that identify the download link and the project link.
DOWNLOAD_LINK_MARKER = "dropbox.com"
PROJECT_LINK_MARKER = "swiftprojects.io"

# Parse failure reasons, in the order they are tested.
ERR_EMPTY_BODY = "empty body"
ERR_NO_HEADER = "no package header found"
ERR_NO_TABLE = "could not find package table"
ERR_NO_PAIRS = "table found but no label:value pairs extracted"
PARSE_ERRORS = (ERR_EMPTY_BODY, ERR_NO_HEADER, ERR_NO_TABLE, ERR_NO_PAIRS)

# Canonical view columns and the field labels folded into each, in priority
# order (first present key wins). Keys are case-sensitive.
FIELD_ALIASES = (
    ("site_id", ("SITE ID", "Site ID", "Landlord Site ID")),
    ("site_name", ("SITE NAME", "Site Name", "Carrier Site Name")),
    ("gc_name", ("GC NAME", "GC Name")),
    ("landlord", ("LANDLORD", "Landlord")),
    ("project", ("PROJECT", "Project Type", "Carrier Project Type")),
    ("project_id", ("PROJECT ID", "Project ID", "Carrier Project ID")),
    ("market", ("MARKET", "Market-County", "County")),
    ("structure_type", ("STRUCTURE TYPE", "Structure Type")),
    ("cm_company", ("CM Company",)),
    ("cm_name", ("CM Name",)),
    ("project_manager", ("Project Manager",)),
    ("equipment_engineer", ("Equipment Engineer",)),
    ("construction_engineer", ("Construction Engineer", "A&E Company")),
    ("raw_files_received", ("RAW FILES RECEIVED", "COP Raw Files Received")),
    ("cx_start", ("CX START", "CX Start")),
    ("cx_complete", ("CX COMPLETE", "CX Complete")),
    ("cx_duration", ("CX Duration",)),
    ("live_review_complete", ("LIVE REVIEW COMPLETE", "Live Review Complete")),
    ("live_review_duration", ("Live Review Duration",)),
    ("revision_files_received", ("REVISION FILES RECEIVED", "Revision Files Received")),
    ("revision_complete", ("REVISION COMPLETE", "Revision Complete")),
    ("cop_complete", ("COP COMPLETE", "COP Complete")),
    ("cop_status", ("COP Status",)),
    ("cop_duration", ("COP Duration",)),
    ("cop_raw_file_duration", ("COP Raw File Duration",)),
    ("cutover_complete", ("Cutover Complete",)),
    ("hr48_raw_file_duration", ("48Hr Raw File Duration",)),
    ("hr48_package_duration", ("48Hr Package Duration",)),
    ("hr48_raw_files_received", ("48Hr Raw Files Received",)),
    ("hr48_package_complete", ("48Hr Package Complete",)),
    ("pmi_cop_complete", ("PMI COP Complete",)),
    ("smart_tool_project_num", ("Smart Tool Project #",)),
    ("mdg_location_id", ("MDG Location ID",)),
    ("landlord_site_name", ("Landlord Site Name",)),
    ("ll_cop_complete", ("LL COP Complete", "LL COP COMPLETE")),
    ("open_items", ("Open Items",)),
    ("fa_code", ("FA Code", "FA CODE")),
)

# Report headers of the canonical columns (fa_code has none: its keys are
# reported as extra columns).
REPORT_HEADERS = {
    "site_id": "Site ID",
    "site_name": "Site Name",
    "gc_name": "GC Name",
    "landlord": "Landlord",
    "project": "Project",
    "project_id": "Project ID",
    "market": "Market",
    "structure_type": "Structure Type",
    "cm_company": "CM Company",
    "cm_name": "CM Name",
    "project_manager": "Project Manager",
    "equipment_engineer": "Equipment Engineer",
    "construction_engineer": "Construction Engineer",
    "raw_files_received": "Raw Files Received",
    "cx_start": "CX Start",
    "cx_complete": "CX Complete",
    "cx_duration": "CX Duration",
    "live_review_complete": "Live Review Complete",
    "live_review_duration": "Live Review Duration",
    "revision_files_received": "Revision Files Received",
    "revision_complete": "Revision Complete",
    "cop_complete": "COP Complete",
    "cop_status": "COP Status",
    "cop_duration": "COP Duration",
    "cop_raw_file_duration": "COP Raw File Duration",
    "cutover_complete": "Cutover Complete",
    "hr48_raw_file_duration": "48Hr Raw File Duration",
    "hr48_package_duration": "48Hr Package Duration",
    "hr48_raw_files_received": "48Hr Raw Files Received",
    "hr48_package_complete": "48Hr Package Complete",
    "pmi_cop_complete": "PMI COP Complete",
    "smart_tool_project_num": "Smart Tool Project #",
    "mdg_location_id": "MDG Location ID",
    "landlord_site_name": "Landlord Site Name",
    "ll_cop_complete": "LL COP Complete",
    "open_items": "Open Items",
}

# Stages of the work at a site, with the date columns that begin and end them.
STAGES = (
    ("construction", "cx_start", "cx_complete"),
    ("closeout", "raw_files_received", "cop_complete"),
    ("revision", "revision_files_received", "revision_complete"),
    ("48hr", "hr48_raw_files_received", "hr48_package_complete"),
)

# Date columns that may state a plan, so a date ahead is no error.
PLANNED_COLUMNS = ("cx_start",)

# Columns whose values are free-text dates, parsed for the report.
DATE_COLUMNS = (
    "raw_files_received",
    "cx_start",
    "cx_complete",
    "live_review_complete",
    "revision_files_received",
    "revision_complete",
    "cop_complete",
    "cutover_complete",
    "hr48_raw_files_received",
    "hr48_package_complete",
    "pmi_cop_complete",
    "ll_cop_complete",
)

# Date values that mean "no date yet"; blanked in date columns.
DATE_PLACEHOLDERS = ("N/A", "No", "PENDING ITEMS", "- -", "--/--/----", "--", "")

# Package-type codes written by older parser versions, and their full titles.
LEGACY_TYPES = (
    ("REVIEW", "CLOSE OUT PACKAGE REVIEW"),
    ("REVISION", "CLOSE OUT PACKAGE REVISION"),
    ("48HR REVIEW", "48 HOUR PACKAGE REVIEW"),
    ("48HR REVISION", "48 HOUR PACKAGE REVISION"),
    ("48HR", "48 HOUR PACKAGE"),
    ("LL COP", "LANDLORD CLOSE OUT PACKAGE"),
    ("PMI", "POST MODIFICATION INSPECTION CLOSE OUT PACKAGE"),
)

# The ten package kinds, in the order a type is tested against them.
PACKAGE_KINDS = (
    "cop_review",
    "cop_revision",
    "live_review",
    "48hr_revision",
    "48hr_review",
    "24hr_review",
    "day1_review",
    "ll_cop",
    "pmi",
    "other",
)

# Mailbox defaults of an incremental load.
DEFAULT_DAYS_BACK = 30
DEFAULT_MAX_RESULTS = 2000
DEFAULT_LABEL = "INBOX"
NO_SUBJECT = "(no subject)"

# Local wall clock the reports use.
REPORT_TIME_ZONE = "America/New_York"


def known_report_keys() -> tuple[str, ...]:
    """Field labels that already have a canonical report column."""
    return tuple(
        key for column, keys in FIELD_ALIASES if column in REPORT_HEADERS for key in keys
    )
