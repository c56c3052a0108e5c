"""Set dinner and pricing tables derived from the menu."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.numbers import deterministic_uniform
from tillhouse.functions.text import concat_ws_strict
from tillhouse.sources.catalog import Database

COURSES = ("starter", "main", "dessert")
MAX_PRICE = 10


def publish_dinner_prices(database: Database, menu: DataFrame, seed: int) -> DataFrame:
    """Overwrite ``menu`` with ``recipe_id`` and the courses, and derive ``dinner``, ``price`` and ``dinner_price``.

    An existing ``dinner`` table is left unchanged. Trial prices are pseudorandom and deterministic for a given seed.
    """
    database.insert("menu", menu, overwrite=True)
    stored_menu = database.read("menu")
    full_menu = concat_ws_strict(" + ", *map(col, COURSES))
    database.save_if_absent(
        "dinner", stored_menu.select("recipe_id", full_menu.alias("full_menu"))
    )
    price = F.round(deterministic_uniform(seed, "recipe_id") * MAX_PRICE, 2)
    database.save("price", stored_menu.select("recipe_id", price.alias("price")))
    return database.save(
        "dinner_price",
        database.read("dinner").join(database.read("price"), "recipe_id"),
    )
