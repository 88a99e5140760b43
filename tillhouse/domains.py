"""Allowed values for each column in the source system. Ranges are inclusive."""

# Sales.
QUANTITY_RANGE = (1, 4)
UNIT_PRICE_RANGE = (50.0, 1000.0)
DISCOUNT_RANGE = (0.0, 0.3)
PAYMENT_METHODS = ("CreditCard", "DebitCard", "PayPal")
DEVICE_TYPES = ("Mobile", "Desktop")

# Products. Brands are numbered from Brand_1.
CATEGORY = "Furniture"
SUBCATEGORIES = (
    "Chair",
    "Table",
    "Sofa",
    "Bed",
    "Cabinet",
    "Desk",
    "Shelf",
    "Wardrobe",
    "Stool",
    "Bench",
)
BRAND_COUNT = 10
UNIT_COST_RANGE = (20.0, 300.0)

# Stores and customers. Cities and states are numbered from City_1 and State_1.
CITY_COUNT = 50
STATE_COUNT = 20
COUNTRIES = (
    "USA",
    "Canada",
    "UK",
    "Germany",
    "France",
    "Spain",
    "Italy",
    "Netherlands",
    "Sweden",
    "Australia",
)
LANGUAGES = ("English", "French", "German", "Spanish", "Italian")
