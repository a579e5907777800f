"""Table layouts: the canonical employee roster and the raw HR extract."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 canonical employee columns in warehouse order, with their types.
ROSTER_FIELDS = [
    ("EmpID", T.LongType()),
    ("Employee_Name", T.StringType()),
    ("Sex", T.StringType()),
    ("MaritalDesc", T.StringType()),
    ("DeptID", T.IntegerType()),
    ("FromDiversityJobFairID", T.IntegerType()),
    ("Salary", T.DecimalType(10, 2)),
    ("Position", T.StringType()),
    ("State", T.StringType()),
    ("Zip", T.StringType()),
    ("DOB", T.DateType()),
    ("CitizenDesc", T.StringType()),
    ("HispanicLatino", T.StringType()),
    ("RaceDesc", T.StringType()),
    ("DateofHire", T.DateType()),
    ("DateofTermination", T.DateType()),
    ("TermReason", T.StringType()),
    ("EmploymentStatus", T.StringType()),
    ("Department", T.StringType()),
    ("ManagerName", T.StringType()),
    ("ManagerID", T.LongType()),
    ("RecruitmentSource", T.StringType()),
    ("PerformanceScore", T.StringType()),
    ("EngagementSurvey", T.DoubleType()),
    ("EmpSatisfaction", T.IntegerType()),
    ("SpecialProjectsCount", T.IntegerType()),
    ("LastPerformanceReview_Date", T.DateType()),
    ("DaysLateLast30", T.IntegerType()),
    ("Absences", T.IntegerType()),
]

ROSTER_COLUMNS = [name for name, _ in ROSTER_FIELDS]
ROSTER_TYPES = dict(ROSTER_FIELDS)
ROSTER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ROSTER_FIELDS])

# The seven numeric code columns that the raw extract carries and cleaning drops.
CODE_COLUMNS = ["MarriedID", "MaritalStatusID", "GenderID", "EmpStatusID",
                "PerfScoreID", "Termd", "PositionID"]

# Raw extract line: delivery metadata plus every payload column as text,
# in the order the HR system writes them.
EXTRACT_META_FIELDS = [
    ("source_file", T.StringType()),
    ("line_number", T.LongType()),
    ("extracted_at", T.TimestampType()),
]
EXTRACT_PAYLOAD_COLUMNS = [
    "Employee_Name", "EmpID", "MarriedID", "MaritalStatusID", "GenderID",
    "EmpStatusID", "DeptID", "PerfScoreID", "FromDiversityJobFairID", "Salary",
    "Termd", "PositionID", "Position", "State", "Zip", "DOB", "Sex",
    "MaritalDesc", "CitizenDesc", "HispanicLatino", "RaceDesc", "DateofHire",
    "DateofTermination", "TermReason", "EmploymentStatus", "Department",
    "ManagerName", "ManagerID", "RecruitmentSource", "PerformanceScore",
    "EngagementSurvey", "EmpSatisfaction", "SpecialProjectsCount",
    "LastPerformanceReview_Date", "DaysLateLast30", "Absences",
]
EXTRACT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EXTRACT_META_FIELDS]
    + [T.StructField(n, T.StringType(), True) for n in EXTRACT_PAYLOAD_COLUMNS]
)
EXTRACT_KEY = ["source_file", "line_number"]

# Typed extract line: delivery metadata followed by the canonical columns.
TYPED_EXTRACT_COLUMNS = [n for n, _ in EXTRACT_META_FIELDS] + ROSTER_COLUMNS
TYPED_EXTRACT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EXTRACT_META_FIELDS]
    + list(ROSTER_SCHEMA.fields)
)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("expected_rows", T.LongType(), True),
    T.StructField("extracted_at", T.TimestampType(), True),
    T.StructField("delivered_at", T.TimestampType(), True),
    T.StructField("sender_system", T.StringType(), True),
])

SCENARIO_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType(), True),
    T.StructField("department", T.StringType(), True),
    T.StructField("raise_pct", T.DoubleType(), True),
    T.StructField("scenario_name", T.StringType(), True),
])

# Column groups by the type the extract's text must parse to.
INTEGER_COLUMNS = [n for n, t in ROSTER_FIELDS
                   if isinstance(t, (T.IntegerType, T.LongType))]
DATE_COLUMNS = [n for n, t in ROSTER_FIELDS if isinstance(t, T.DateType)]
