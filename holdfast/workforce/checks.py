"""Data quality checks that an employee table must pass before downstream use."""

from holdfast.operators.validation import InRange, InSet, NotNull, Unique
from holdfast.schemas import EMPLOYEE_BATCHES
from holdfast.workforce.exits import TERMINATION_TYPES

MIN_AGE, MAX_AGE = 16, 80

EMPLOYEE_CHECKS = (
    NotNull("employee_number"),
    Unique("employee_number"),
    InRange("age", MIN_AGE, MAX_AGE),
    InRange("monthly_income", 0, 50000),
    InRange("years_at_company", 0, 60),
    InSet("attrition", ("Yes", "No"), "values_in_set_yes_no"),
    InSet("over_time", ("Yes", "No"), "values_in_set_yes_no"),
    InSet("termination_type", TERMINATION_TYPES),
)
# Monthly uploads describe current employees, so they have no outcome columns to check.
UPLOAD_CHECKS = tuple(
    check for check in EMPLOYEE_CHECKS if check.column in EMPLOYEE_BATCHES.names
)
