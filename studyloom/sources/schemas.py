"""Schema definitions. The sources enforce no constraints, so every column is nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from studyloom.functions.arithmetic import MONEY_SCALE

TEXT = StringType()
COUNT = IntegerType()
MONEY = DecimalType(28, MONEY_SCALE)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _text_schema(*column_names: str) -> StructType:
    return _schema(**dict.fromkeys(column_names, TEXT))


RAW_ACCOUNTS = _text_schema(
    "user_id",
    "email",
    "gender",
    "user_create_date",
    "user_last_modified_date",
    "birthdate",
    "city",
    "zip",
    "state",
)
RAW_PROFILES = _text_schema("learner_id", "degree", "institution", "major", "country")
# Two source columns are misnamed: enrollment_id is the learner ID, learner_id the opportunity ID.
RAW_APPLICATIONS = _text_schema(
    "enrollment_id", "learner_id", "assigned_cohort", "apply_date", "status"
)
RAW_COHORTS = _text_schema("cohort_id", "cohort_code", "start_date", "end_date", "size")
RAW_OPPORTUNITIES = _text_schema(
    "opportunity_id",
    "opportunity_name",
    "category",
    "opportunity_code",
    "tracking_questions",
)
RAW_CAMPAIGNS = _schema(
    ad_account_name=TEXT,
    campaign_name=TEXT,
    delivery_status=TEXT,
    delivery_level=TEXT,
    reach=COUNT,
    outbound_clicks=COUNT,
    landing_page_views=COUNT,
    result_type=TEXT,
    results=COUNT,
    cost_per_result=MONEY,
    amount_spent=MONEY,
    cpc=MONEY,
    reporting_starts=TimestampNTZType(),
)
ACCOUNT_UPDATES = StructType([StructField("update_id", LongType()), *RAW_ACCOUNTS])
CAMPAIGN_EXPORTS = _schema(
    export_id=LongType(), exported_at=TimestampNTZType(), csv_text=TEXT
)
COUNTRY_REGIONS = _text_schema("country", "region_name")

LEARNER_SOURCES = {
    "raw_accounts": RAW_ACCOUNTS,
    "raw_profiles": RAW_PROFILES,
    "raw_applications": RAW_APPLICATIONS,
    "raw_cohorts": RAW_COHORTS,
    "raw_opportunities": RAW_OPPORTUNITIES,
}
RAW_SOURCES = {**LEARNER_SOURCES, "raw_campaigns": RAW_CAMPAIGNS}
INPUT_SCHEMAS = {
    **RAW_SOURCES,
    "account_updates": ACCOUNT_UPDATES,
    "campaign_exports": CAMPAIGN_EXPORTS,
    "country_regions": COUNTRY_REGIONS,
}

MASTER_SCHEMA = _schema(
    index_no=LongType(),
    gender=TEXT,
    birthdate=DateType(),
    city=TEXT,
    state=TEXT,
    learner_id=TEXT,
    institution=TEXT,
    country=TEXT,
    degree=TEXT,
    major=TEXT,
    status=IntegerType(),
    apply_date=TimestampType(),
    cohort_code=TEXT,
    start_date=TimestampNTZType(),
    end_date=TimestampNTZType(),
    size=COUNT,
    opportunity_name=TEXT,
    category=TEXT,
)
