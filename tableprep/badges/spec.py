"""Schema and validation rules for a badges dump."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableprep.functions.predicates import below, equal_to, is_missing, not_in
from tableprep.functions.text import is_blank, is_padded, is_placeholder
from tableprep.spec import Field, Rule, TableSpec

# Badge classes, and the id of the site's system account.
GOLD, SILVER, BRONZE = 1, 2, 3
BADGE_CLASSES = (GOLD, SILVER, BRONZE)
SYSTEM_USER_ID = -1

ID = Field("Id", "id", "bigint")
USER = Field("UserId", "user_id", "bigint")
NAME = Field("Name", "name", "string", normalize=True)
DATE = Field("Date", "date", "timestamp")
CLASS = Field("Class", "badge_class", "int")
TAG_BASED = Field("TagBased", "tag_based", "boolean")

NULL_DATE = Rule("null_date", DATE.raw, is_missing, "null_dates")
NULL_USER = Rule("null_user", USER.raw, is_missing, "null_user_ids")
NULL_NAME = Rule("null_name", NAME.raw, is_missing, "null_names")
INVALID_CLASS = Rule(
    "invalid_class",
    CLASS.raw,
    not_in(*BADGE_CLASSES),
    "invalid_classes",
    shown=(ID.raw, CLASS.raw),
)
NEGATIVE_USER = Rule(
    "negative_user",
    USER.raw,
    below(0),
    "negative_user_ids",
    shown=(ID.raw, USER.raw, NAME.raw),
)
EMPTY_NAME = Rule("empty_name", NAME.raw, is_blank, "empty_names")
PADDED_NAME = Rule("padded_name", NAME.raw, is_padded, "padded_names")
PLACEHOLDER_NAME = Rule(
    "placeholder_name", NAME.raw, is_placeholder, "placeholder_names"
)
SYSTEM_USER_RULE = Rule("system_user", USER.raw, equal_to(SYSTEM_USER_ID))

# Violations that cleaning cannot fix. Padding is trimmed, and empty names count as placeholders.
BLOCKING_RULES = (
    NULL_DATE,
    NULL_USER,
    NULL_NAME,
    INVALID_CLASS,
    NEGATIVE_USER,
    PLACEHOLDER_NAME,
)

BADGES = TableSpec(
    fields=(ID, USER, NAME, DATE, CLASS, TAG_BASED),
    key=ID,
    label=NAME,
    time=DATE,
    year="badge_year",
    rules=(
        NULL_DATE,
        NULL_USER,
        NULL_NAME,
        INVALID_CLASS,
        NEGATIVE_USER,
        EMPTY_NAME,
        PADDED_NAME,
        PLACEHOLDER_NAME,
    ),
    headlines=(INVALID_CLASS, NULL_DATE, NULL_USER, NEGATIVE_USER, PADDED_NAME),
    notices=(PLACEHOLDER_NAME, SYSTEM_USER_RULE),
    categories={"class": CLASS, "tag_based": TAG_BASED},
    ranges=(DATE, USER),
)


def has_user() -> Column:
    """Return a predicate matching cleaned rows with a non-null, non-negative user id."""
    return F.col("user_id") >= 0


def has_class() -> Column:
    return F.col("badge_class").isin(*BADGE_CLASSES)


def medal_counts() -> list[Column]:
    """Return aggregate expressions counting ``gold``, ``silver`` and ``bronze`` in cleaned rows."""
    class_by_medal = {"gold": GOLD, "silver": SILVER, "bronze": BRONZE}
    return [
        F.count_if(F.col("badge_class") == n).alias(medal)
        for medal, n in class_by_medal.items()
    ]
