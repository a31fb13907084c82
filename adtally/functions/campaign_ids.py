"""Normalize the campaign ids of attribution events to match those in the spend feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, regexp_replace, when

# The key and channel under which activity without a campaign is reported.
ORGANIC_KEY = "(organic)"
ORGANIC_CHANNEL = "Organic"

# Patterns stripped from an id, in order: surrounding Unicode whitespace, one platform
# prefix, and the ".0" suffix added when a tool reads the id as a floating-point number.
NOISE_PATTERNS = {
    "space": r"(?U)^\s++|(?<!\s)\s++\z",
    "prefix": r"^(meta_|tiktok_|google_)",
    "float_tail": r"\.0\z",
}


def clean_campaign_id(raw_id_col: str) -> Column:
    """Strip ``NOISE_PATTERNS`` from the id, returning null (organic) if the result is empty."""
    cleaned = raw_id_col
    for pattern in NOISE_PATTERNS.values():
        cleaned = regexp_replace(cleaned, pattern, "")
    # Fast path: most ids are empty or plain numbers and can skip the regexes.
    is_clean = (
        f"{raw_id_col} >= '0' AND {raw_id_col} < ':' AND right({raw_id_col}, 1) BETWEEN '0' AND '9' "
        f"AND NOT endswith({raw_id_col}, '.0')"
    )
    return when(expr(is_clean), col(raw_id_col)).when(
        expr(f"{raw_id_col} != ''"), nullif(cleaned, lit(""))
    )


def detect_noise(raw_id_col: str) -> dict[str, Column]:
    """Return a boolean column per noise type, true if cleaning strips that noise from the id."""
    flags = {}
    remaining = coalesce(raw_id_col, lit(""))
    for noise_type, pattern in NOISE_PATTERNS.items():
        flags[noise_type] = remaining.rlike(pattern)
        remaining = regexp_replace(remaining, pattern, "")
    return flags
