"""Explicit schemas for every table the library reads or publishes. Types are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def numeric_columns(schema: StructType) -> list[str]:
    """Return the numeric column names in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def text_columns(schema: StructType) -> list[str]:
    """Return the string column names in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


_BASE = {
    "age": INT,
    "business_travel": STRING,
    "daily_rate": DOUBLE,
    "department": STRING,
    "distance_from_home": INT,
    "education": INT,
    "education_field": STRING,
    "environment_satisfaction": INT,
    "gender": STRING,
    "hourly_rate": DOUBLE,
    "job_involvement": INT,
    "job_level": INT,
    "job_role": STRING,
    "job_satisfaction": INT,
    "marital_status": STRING,
    "monthly_income": DOUBLE,
    "monthly_rate": DOUBLE,
    "num_companies_worked": INT,
    "over_time": STRING,
    "percent_salary_hike": DOUBLE,
    "performance_rating": INT,
    "relationship_satisfaction": INT,
    "stock_option_level": INT,
    "total_working_years": INT,
    "training_times_last_year": INT,
    "work_life_balance": INT,
    "years_at_company": INT,
    "years_in_current_role": INT,
    "years_since_last_promotion": INT,
    "years_with_curr_manager": INT,
}
_MASTER = {
    "employee_number": BIGINT,
    **_BASE,
    "attrition": STRING,
    "over18": STRING,
    "employee_count": INT,
    "standard_hours": INT,
}
_RAW = {
    "row_no": BIGINT,
    **_MASTER,
    "race_ethnicity": STRING,
    "recruitment_source": STRING,
    "manager_id": STRING,
    "hire_date": STRING,
    "termination_notes": STRING,
}
_ENGINEERED = {
    "tenure_bucket": STRING,
    "is_new_hire": INT,
    "age_group": STRING,
    "income_per_experience_year": DOUBLE,
    "satisfaction_composite": DOUBLE,
}
_CLEANED = _RAW | {
    "age": DOUBLE,
    "distance_from_home": DOUBLE,
    "years_at_company": DOUBLE,
    "hire_date": DATE,
    "performance_rating_was_missing": INT,
    **_ENGINEERED,
    "hire_day_of_week": STRING,
    "hired_on_weekend": INT,
    "termination_type": STRING,
    "attrition_label_voluntary_only": DOUBLE,
}
_FEATURES = _BASE | {
    "distance_from_home": DOUBLE,
    "total_working_years": DOUBLE,
    "years_at_company": DOUBLE,
    "years_in_current_role": DOUBLE,
    "years_since_last_promotion": DOUBLE,
    "years_with_curr_manager": DOUBLE,
    "recruitment_source": STRING,
    **_ENGINEERED,
    "hired_on_weekend": INT,
}

BASE_FIELDS = struct(**_BASE)
ENGINEERED_FIELDS = struct(**_ENGINEERED)
# Allowlist of model features. Excludes identifiers, the target and columns that leak the target.
FEATURES = struct(**_FEATURES)
# Cleaning imputes invalid ages with the median, which may be fractional.
CLEANED_FEATURES = struct(**_FEATURES | {"age": DOUBLE})

EMPLOYEE_MASTER = struct(**_MASTER)
EMPLOYEE_RAW = struct(**_RAW)
EMPLOYEE_CLEANED = struct(**_CLEANED)
STAFF_ROSTER = struct(
    emp_id=BIGINT,
    sex=STRING,
    marital_desc=STRING,
    dob=STRING,
    date_of_hire=STRING,
    department=STRING,
    salary=DOUBLE,
    termd=INT,
    term_reason=STRING,
    performance_score=STRING,
    engagement_survey=DOUBLE,
    emp_satisfaction=INT,
    race_desc=STRING,
    manager_id=BIGINT,
    recruitment_source=STRING,
    special_projects_count=INT,
)
UNIFIED_EMPLOYEES = struct(
    employee_id=STRING,
    source_dataset=STRING,
    gender=STRING,
    marital_status=STRING,
    age=INT,
    monthly_income=DOUBLE,
    tenure_years=INT,
    attrition_label=DOUBLE,
    overtime_flag=INT,
    department_category=STRING,
    performance_rating=STRING,
    satisfaction_score=DOUBLE,
    race_ethnicity=STRING,
    manager_id=STRING,
    recruitment_source=STRING,
    special_projects_count=INT,
    num_companies_worked=INT,
    training_times_last_year=INT,
    distance_from_home=INT,
)
EMPLOYEE_BATCHES = struct(
    batch_row_id=BIGINT,
    batch_month=DATE,
    received_at=TIMESTAMP,
    employee_number=BIGINT,
    manager_id=STRING,
    **_BASE,
    recruitment_source=STRING,
    hired_on_weekend=INT,
)
SCORING_RECORDS = struct(record_id=BIGINT, **_FEATURES, actual=INT)
API_REQUESTS = struct(request_id=BIGINT, sent_at=TIMESTAMP, body=STRING)
CANDIDATE_SCORES = struct(
    employee_number=BIGINT,
    stage=STRING,
    model_name=STRING,
    data_split=STRING,
    gender=STRING,
    marital_status=STRING,
    age_group=STRING,
    actual=INT,
    risk_score=DOUBLE,
)
PREDICTION_LOG = struct(
    prediction_id=BIGINT, scored_at=TIMESTAMP, employee_number=BIGINT, risk_score=DOUBLE
)
EXIT_RECORDS = struct(
    exit_id=BIGINT,
    employee_number=BIGINT,
    exit_date=DATE,
    recorded_at=TIMESTAMP,
    exit_notes=STRING,
)
LINEAR_MODEL = struct(
    term=STRING,
    kind=STRING,
    feature=STRING,
    category=STRING,
    weight=DOUBLE,
    fill_value=DOUBLE,
    center=DOUBLE,
    spread=DOUBLE,
    train_mean=DOUBLE,
    train_min=DOUBLE,
    train_max=DOUBLE,
)
_TREE_NODE = {
    "node_id": BIGINT,
    "tree_id": BIGINT,
    "node_depth": INT,
    "kind": STRING,
    "feature": STRING,
    "category": STRING,
    "threshold": DOUBLE,
    "fill_value": DOUBLE,
    "left_id": BIGINT,
    "right_id": BIGINT,
    "cover": BIGINT,
}
FOREST_NODES = struct(**_TREE_NODE, node_risk=DOUBLE)
BOOSTED_NODES = struct(**_TREE_NODE, node_log_odds=DOUBLE)
COURSE_CATALOG = struct(
    course_id=BIGINT,
    course_name=STRING,
    course_category=STRING,
    job_role=STRING,
    is_compliance=BOOLEAN,
)

TABLES = {
    "employee_master": EMPLOYEE_MASTER,
    "staff_roster": STAFF_ROSTER,
    "employee_raw": EMPLOYEE_RAW,
    "employee_batches": EMPLOYEE_BATCHES,
    "scoring_records": SCORING_RECORDS,
    "api_requests": API_REQUESTS,
    "candidate_scores": CANDIDATE_SCORES,
    "prediction_log": PREDICTION_LOG,
    "exit_records": EXIT_RECORDS,
    "linear_model": LINEAR_MODEL,
    "forest_nodes": FOREST_NODES,
    "course_catalog": COURSE_CATALOG,
}
