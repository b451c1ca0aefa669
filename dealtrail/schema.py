"""Field names, positions and headers of the deal record."""

from __future__ import annotations

# Cell positions of the eight listing fields in a result-table row.
LISTING_FIELDS: list[tuple[str, int]] = [
    ("address", 1),
    ("area_sqm", 2),
    ("deal_date", 3),
    ("price", 4),
    ("parcel", 5),
    ("property_type", 6),
    ("rooms", 7),
    ("floor", 8),
]

# Cell positions of the three fields read from an opened detail panel.
DETAIL_FIELDS: list[tuple[str, int]] = [
    ("build_year", 3),
    ("price_per_sqm", 4),
    ("building_floors", 5),
]

# Earlier sales start at this detail position, as (date, price) pairs.
HISTORY_OFFSET = 8

# Fields that identify a deal; the fingerprint is built from them in this order.
KEY_FIELDS = ["address", "deal_date", "price", "parcel"]

RECORD_FIELDS = [n for n, _ in LISTING_FIELDS] + [n for n, _ in DETAIL_FIELDS]

# Hebrew column headers used in exported CSV files and snapshot records, in record order.
HEBREW_HEADERS: dict[str, str] = {
    "address": "כתובת",
    "area_sqm": 'מ"ר',
    "deal_date": "תאריך עסקה",
    "price": "מחיר",
    "parcel": "גוש/חלקה/תת-חלקה",
    "property_type": "סוג נכס",
    "rooms": "חדרים",
    "floor": "קומה",
    "build_year": "שנת בנייה",
    "price_per_sqm": 'מחיר למ"ר',
    "building_floors": "קומות במבנה",
}

# Header of the neighborhood column added when per-neighborhood files are combined.
NEIGHBORHOOD_HEADER = "שכונה"

# Identity of a captured row, and of a deal within it.
ROW_KEY = ["run_id", "page_num", "row_idx"]
ARRIVAL_ORDER = ["run_id", "page_num", "row_idx", "deal_idx"]

# Default page cap of one search.
MAX_PAGES = 100
