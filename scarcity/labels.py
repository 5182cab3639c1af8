"""Status labels, alert types and message templates of the listing and the alert log."""

# Status labels as the listing prints them.
ACTIVE = "Currently in Shortage"
RESOLVED = "Resolved Shortage"
# Older spelling of RESOLVED that early snapshots carry.
OLD_RESOLVED = "Resolved"

# The status filter's "no filter" choice.
ALL_STATUSES = "Todos"

# Alert types stored in the alert log.
NEW_SHORTAGE = "nueva_escasez"
SHORTAGE_RESOLVED = "escasez_resuelta"

# Alert message templates: product name, then the snapshot date as yyyy-mm-dd.
NEW_SHORTAGE_MESSAGE = "%s entró en escasez el %s"
RESOLVED_MESSAGE = "%s resolvió su escasez el %s"

# Display classes of a status in the listing view.
CLASS_ACTIVE = "active"
CLASS_RESOLVED = "resolved"
CLASS_OTHER = "other"

# Table names of the stored history and alert log.
HISTORY_TABLE = "medical_products"
ALERT_TABLE = "alert_log"
ARCHIVE_TABLE = "archive_rows"
PAGES_TABLE = "listing_pages"
