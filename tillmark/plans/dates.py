"""The default reporting calendar for plans."""

from datetime import date

from tillmark.functions.dates import Period

REPORT_DATE = date(2025, 3, 31)
PREVIOUS_MONTH_END = date(2025, 2, 28)
PREVIOUS_QUARTER_END = date(2024, 12, 31)
REPORT_YEAR = Period.year(2024)
HISTORY = Period(date(2023, 1, 1), date(2025, 4, 30))
# The last day in the stored tables; later data comes from the feeds.
EXTRACT_DATE = date(2025, 4, 20)
