"""Row-level reject reasons, as reported in quarantine output and metrics."""

MALFORMED = "malformed"
BAD_DATE = "bad_date"
BAD_QUANTITY = "bad_quantity"
MISSING_REQUIRED = "missing_required"
BAD_TYPE = "bad_type"

FIELD_ERRORS = (BAD_DATE, BAD_QUANTITY, MISSING_REQUIRED, BAD_TYPE)
