"""Constants and defaults shared by all jobs."""

MISSING = "NA"
SEPARATOR = ";"
EXCLUDED_STATUS = "Cancelled"
SEED = 42
DECISION_THRESHOLD = 0.5

# Brands targeted by the offer when neither the caller nor the dataset specifies any.
DEFAULT_TARGET_BRANDS = (
    "Allegra K",
    "Calvin Klein",
    "Carhartt",
    "Hanes",
    "Volcom",
    "Nautica",
    "Quiksilver",
    "Diesel",
    "Dockers",
)

# Feature types: categorical (one value per customer), numeric, or sequence (one token per purchase).
CATEGORICAL_COLUMNS = ("gender", "country", "city")
PROFILE_COLUMNS = (*CATEGORICAL_COLUMNS, "age")
HISTORY_COLUMNS = ("brand", "department", "category")
TEXT_FEATURES = (*CATEGORICAL_COLUMNS, *HISTORY_COLUMNS)
FEATURES = (*PROFILE_COLUMNS, *HISTORY_COLUMNS)

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Columns that can identify an example, depending on its source.
KEY_COLUMNS = ("example_id", "user_id", "line_id")

# A customer with conflicting profiles produces one example per profile.
EXAMPLE_KEY = ("user_id", *PROFILE_COLUMNS)
