"""Series catalog codes used by the jobs."""

# duration_code: the type of value that a series reports.
QUARTERLY_GROWTH = "2"
INDEX_LEVEL = "3"

# seasonal: whether the source has seasonally adjusted the series.
SEASONALLY_ADJUSTED = "S"
NOT_SEASONALLY_ADJUSTED = "U"
