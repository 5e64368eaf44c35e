"""Business rules that fill missing product attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subcategory names that map to a category.  Matching is exact and case-sensitive.
CLOTHING_SUBCATEGORIES = ("Gloves", "Shorts", "Socks", "Tights", "Vests")
ACCESSORY_SUBCATEGORIES = ("Locks", "Lights", "Headsets", "Helmets", "Pedals", "Pumps")
COMPONENT_SUBCATEGORIES = ("Wheels", "Saddles")
COMPONENT_MARKER = "Frames"
DEFAULT_CATEGORY = "Others"
DEFAULT_COLOR = "N/A"


def default_fill(c: Column, default: str) -> Column:
    """Replace NULL with a constant."""
    return F.coalesce(c, F.lit(default))


def category_from_subcategory(sub: Column) -> Column:
    """Category derived from a subcategory; the first matching rule wins:
    clothing names, then accessory names, then anything containing 'Frames' or the component
    names, else 'Others'."""
    return (
        F.when(sub.isin(*CLOTHING_SUBCATEGORIES), F.lit("Clothing"))
        .when(sub.isin(*ACCESSORY_SUBCATEGORIES), F.lit("Accessories"))
        .when(sub.contains(COMPONENT_MARKER) | sub.isin(*COMPONENT_SUBCATEGORIES), F.lit("Components"))
        .otherwise(F.lit(DEFAULT_CATEGORY))
    )


def fill_category(category: Column, sub: Column) -> Column:
    """Keep a non-NULL category, else derive it from the subcategory; never NULL."""
    return F.coalesce(category, category_from_subcategory(sub))
