"""DuckDB SQL stating the rules of the end-to-end refresh, over the premium_feed view.

Staging is the clean feed after its CSV round trip (empty text as NULL);
the mart is then built over that staging exactly as over premium_staging.
"""

from __future__ import annotations

from paymart.operators.cleaning_sql import STAGING_FROM_CLEAN_FEED
from paymart.operators.sql_text import STAR_CTES

FEED_TO_MART_REFRESH = (
    f"WITH refreshed_staging AS ({STAGING_FROM_CLEAN_FEED}),\n"
    + STAR_CTES.replace("premium_staging", "refreshed_staging")
    + "\nSELECT * FROM mart"
)
