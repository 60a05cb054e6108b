"""Default merchant categories, used when a load provides none."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Descriptions of common ISO 18245 merchant category codes.
COMMON_CATEGORIES = {
    4111: "Local/Suburban Commuter Transport",
    4121: "Taxicabs and Limousines",
    4131: "Bus Lines",
    4784: "Tolls and Bridge Fees",
    4814: "Telecom Services",
    4829: "Money Transfer",
    4899: "Cable/Satellite/Pay TV",
    4900: "Utilities",
    5251: "Hardware Stores",
    5300: "Wholesale Clubs",
    5310: "Discount Stores",
    5311: "Department Stores",
    5411: "Grocery Stores/Supermarkets",
    5412: "Convenience Stores",
    5499: "Misc Food Stores",
    5541: "Service Stations (Fuel)",
    5542: "Automated Fuel Dispensers",
    5651: "Family Clothing Stores",
    5661: "Shoe Stores",
    5691: "Men's/Women's Clothing",
    5712: "Furniture/Home Furnishings",
    5732: "Electronics Stores",
    5812: "Eating Places/Restaurants",
    5813: "Bars/Taverns/Nightclubs",
    5814: "Fast Food Restaurants",
    5912: "Drug Stores/Pharmacies",
    5921: "Package Stores (Beer/Wine/Liquor)",
    5941: "Sporting Goods Stores",
    5942: "Book Stores",
    5947: "Gift/Novelty Stores",
    5964: "Direct Marketing/Catalog",
    5967: "Direct Marketing/Inbound Tele",
    5977: "Cosmetic Stores",
    5992: "Florists",
    5999: "Misc Retail",
    6011: "ATM/Cash Withdrawal",
    6300: "Insurance",
    7011: "Hotels/Motels/Resorts",
    7230: "Beauty/Barber Shops",
    7298: "Health and Beauty Spas",
    7372: "Computer Programming Services",
    7538: "Auto Service Shops",
    7542: "Car Washes",
    7801: "Online Gambling",
    7802: "Horse/Dog Racing",
    7832: "Motion Picture Theaters",
    7995: "Betting/Casino Gaming",
    8011: "Doctors/Physicians",
    8021: "Dentists",
    8043: "Optometrists",
    8062: "Hospitals",
    8099: "Health Practitioners",
    8111: "Legal Services",
    8931: "Accounting/Bookkeeping",
    9402: "Postal Services",
}


def build_common_categories(spark: SparkSession) -> DataFrame:
    codes, descriptions = zip(*COMMON_CATEGORIES.items())
    return spark.createDataFrame(
        pa.table({"mcc": codes, "category_description": descriptions})
    )
