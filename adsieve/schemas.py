"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

# The 18 raw columns of an exported ad, in export order.
RAW_COLUMNS = (
    "title",
    "location",
    "department",
    "salary_range",
    "company_profile",
    "description",
    "requirements",
    "benefits",
    "telecommuting",
    "has_company_logo",
    "has_questions",
    "employment_type",
    "required_experience",
    "required_education",
    "industry",
    "function",
    "fraudulent",
    "in_balanced_dataset",
)

# Free-text columns whose nulls become empty strings before any feature work.
FILLED_COLUMNS = (
    "location",
    "department",
    "company_profile",
    "description",
    "requirements",
    "benefits",
    "employment_type",
    "required_experience",
    "required_education",
    "industry",
    "function",
)

# The four fields that make up the model's ad text, in join order.
MODEL_TEXT_COLUMNS = ("company_profile", "description", "requirements", "benefits")

# The ten fields of the wider exploration text, in join order.
EXPLORE_TEXT_COLUMNS = (
    "department",
    "company_profile",
    "description",
    "requirements",
    "benefits",
    "employment_type",
    "required_experience",
    "required_education",
    "industry",
    "function",
)

# Categorical columns examined for fraud concentration.
CATEGORY_COLUMNS = (
    "department",
    "employment_type",
    "required_experience",
    "required_education",
    "industry",
    "function",
)

# Yes-or-no columns, 't' or 'f'.
FLAG_COLUMNS = ("telecommuting", "has_company_logo", "has_questions")

UNUSED_EXPORT_FLAG = "in_balanced_dataset"
LABEL = "fraudulent"
FAKE = "t"
REAL = "f"

# posting_id followed by the 18 raw columns: the declared schema of an ad file.
AD_SCHEMA = T.StructType(
    [T.StructField("posting_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
)

# What tells one arriving record from all others, and its ad.
RECORD_COLUMNS = ("file_name", "record_no", "posting_id", *RAW_COLUMNS)

# Hand features in model order (before the two category indexes).
HAND_FEATURES = (
    "short_description",
    "ultra_short_description",
    "upper_ratio_letters",
    "tags_ratio",
    "spamwords",
    "upper_wc",
)

# The feature table: posting_id plus the eleven columns the model reads.
FEATURE_COLUMNS = (
    "posting_id",
    "full_description",
    "short_description",
    "ultra_short_description",
    "upper_ratio_letters",
    "tags_ratio",
    "spamwords",
    "upper_wc",
    "has_company_logo",
    "nohtml_benefits",
    "company_id",
    "fraudulent",
)

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("posting_id", T.LongType(), True),
        T.StructField("full_description", T.StringType(), True),
        T.StructField("short_description", T.IntegerType(), True),
        T.StructField("ultra_short_description", T.IntegerType(), True),
        T.StructField("upper_ratio_letters", T.DoubleType(), True),
        T.StructField("tags_ratio", T.DoubleType(), True),
        T.StructField("spamwords", T.IntegerType(), True),
        T.StructField("upper_wc", T.IntegerType(), True),
        T.StructField("has_company_logo", T.StringType(), True),
        T.StructField("nohtml_benefits", T.StringType(), True),
        T.StructField("company_id", T.LongType(), True),
        T.StructField("fraudulent", T.StringType(), True),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("company_profile", T.StringType(), True),
        T.StructField("fake_ads", T.LongType(), True),
    ]
)
