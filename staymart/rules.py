"""The hotel group's business constants."""

from decimal import Decimal

# Placeholder used in booking exports for an unspecified segment, channel or meal.
UNDEFINED = "Undefined"

# Discount per market segment, as a fraction of the rate. Unlisted segments have no discount.
SEGMENT_DISCOUNTS = {
    "Direct": Decimal("0.10"),
    "Corporate": Decimal("0.15"),
    "Online TA": Decimal("0.30"),
    "Offline TA/TO": Decimal("0.30"),
    "Complementary": Decimal("1.00"),
    "Groups": Decimal("0.10"),
    "Aviation": Decimal("0.20"),
}

# Meal plan code -> (cost per guest night, description). Unlisted plans have zero cost and no description.
MEAL_PLANS = {
    "BB": (Decimal("12.99"), "Bed and Breakfast"),
    "FB": (Decimal("21.99"), "Full Board"),
    "HB": (Decimal("17.99"), "Half Board"),
    "SC": (Decimal("35.00"), "Self Catering"),
}

# Maps non-standard country codes in exports to their ISO 3166-1 alpha-3 equivalents.
COUNTRY_REPAIRS = {"CN": "CHN", "TMP": "TLS"}

# An agent's display code is AGENT_CODE_PREFIX followed by AGENT_CODE_WIDTH characters of the agent ID.
AGENT_CODE_PREFIX = "AG"
AGENT_CODE_WIDTH = 3
