"""Column roles of the product table.

The product table is wide (204 columns) but the clustering jobs only use three
roles: identifiers, nutrient features and the category text. The full column
layout is not hard-coded; it is taken from the product table's own schema
(see :func:`nutriseg.sources.tables.table_layout`).
"""

from __future__ import annotations

from dataclasses import dataclass

# Identifier columns of a product, in output order.
ID_COLUMNS = ("code", "product_name")

# The 15 nutrient features used for clustering, in model (pos) order.
FEATURES = (
    "energy_kcal_100g",
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "trans_fat_100g",
    "cholesterol_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
    "calcium_100g",
    "iron_100g",
    "nutrition_score_fr_100g",
)

# The category column.
CATEGORY_COLUMN = "categories_en"

KEY = "code"
LABEL = "prediction"


@dataclass(frozen=True)
class Roles:
    """Ordered identifier, feature and category column names."""

    ids: tuple[str, ...] = ID_COLUMNS
    features: tuple[str, ...] = FEATURES
    categories: tuple[str, ...] = (CATEGORY_COLUMN,)

    @property
    def key(self) -> str:
        return self.ids[0]

    @property
    def columns(self) -> list[str]:
        return [*self.ids, *self.features, *self.categories]


FOOD_ROLES = Roles()
