"""Column expressions for the (key, value) tags of a charge. Keys and values are matched exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COST_CENTER_KEY = "CostCenter"


def filter_valid_tags(tags: Column | str) -> Column:
    """Keep the tags whose key and value are neither null nor empty, preserving their order."""
    return F.filter(tags, lambda tag: (tag["key"] != "") & (tag["value"] != ""))


def get_tag_value(tags: Column | str, key: str) -> Column:
    """Return the value of the first valid tag with this key, or null if there is none."""
    return F.get(F.filter(filter_valid_tags(tags), lambda tag: tag["key"] == key), 0)[
        "value"
    ]


def cost_center(tags: Column | str = "tags") -> Column:
    """Return a charge's ``cost_center``, or null if it is untagged."""
    return get_tag_value(tags, COST_CENTER_KEY).alias("cost_center")
