"""DuckDB reference queries for the station search and drop-down list."""

from spokecast.plans.shared_sql import COVERED_CTE, CURRENT_LISTING_CTE, build_query

_LABELLED_CTE = """
labelled AS (
  SELECT station, station_name, station_name || ' (#' || station || ')' AS label
  FROM covered JOIN current_listing USING (station) WHERE station_name IS NOT NULL)"""

SEARCH_RESULTS = build_query(
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    _LABELLED_CTE,
    """
SELECT term, station, label, count(*) AS searches
FROM search_terms JOIN labelled ON contains(lower(label), lower(term)) GROUP BY ALL""",
)

PICKER_LIST = build_query(
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    _LABELLED_CTE,
    "SELECT *, (row_number() OVER (ORDER BY icu_sort_key(station_name, 'fr'), station))::INT AS position FROM labelled",
)
