"""Column layouts, domain constants and defaults shared by all operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Tool names that open and close a deploy-test-destroy cycle.
APPLY_TOOL = "terraform apply"
DESTROY_TOOL = "terraform destroy"

# Identity given to the summary row of a folded cycle.
CYCLE_APPROACH = 5
CYCLE_TOOL = "terraform test"

# Test approaches: 1-4 are static checks, 5-6 run against deployed infrastructure.
STATIC_APPROACHES = (1, 2, 3, 4)
DYNAMIC_APPROACHES = (5, 6)

# Defaults of the analysis parameters.
COMPLETE_CASE = 14  # a build that ran this case ran the whole suite
STATIC_CUTOFF = 140  # static cohorts keep builds strictly above this number
NET_THRESHOLD_S = 60.0  # dynamic runs up to this many seconds share a deployed environment
SHARED_CYCLE_CASES = (4, 7, 9)  # cases that run inside one shared apply-destroy cycle

# Value written for a missing case id or defect category.
NO_ID = -1

# Old per-category case ids and their current numbers, applied to archived measurement lines:
# (defect category, old case, approach, tool prefix or None for any tool, new case).
CASE_RENUMBERING = (
    (1, 1, 5, None, 3),
    (1, 2, 5, None, 4),
    (2, 1, 4, "terra", 5),
    (2, 2, 4, "pytest", 6),
    (2, 1, 5, None, 7),
    (3, 1, 4, "pytest", 8),
    (3, 1, 5, None, 9),
    (4, 1, 4, "pytest", 10),
    (5, 1, 5, None, 11),
    (6, 1, 4, "pytest", 13),
)

# Columns appended to every measurement-file header when it becomes a merged-log header.
METADATA_HEADER_SUFFIX = ",revision,build_start,build_duration(hh:mm:ss)"

# Header of the version-3 merged log, the layout every report reads.
V3_HEADER = (
    "build,defect_category,test_case,test_approach,test_tool,runtime(seconds),costs(USD)"
    + METADATA_HEADER_SUFFIX
)

# Rows per window group when scanning a build's rows in order; bounds the memory of one task.
DEFAULT_CHUNK_ROWS = 1 << 12

MEASUREMENT_LOG = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("build", T.LongType()),
        T.StructField("defect_category", T.IntegerType()),
        T.StructField("test_case", T.LongType()),
        T.StructField("test_approach", T.IntegerType()),
        T.StructField("test_tool", T.StringType()),
        T.StructField("runtime_s", T.DoubleType()),
        T.StructField("cost_usd", T.DoubleType()),
        T.StructField("revision", T.StringType()),
        T.StructField("build_start", T.LongType()),
        T.StructField("build_duration", T.StringType()),
    ]
)

LANDED_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RATE_CARD = T.StructType(
    [
        T.StructField("resource", T.StringType()),
        T.StructField("hourly_usd", T.DecimalType(12, 6)),
        T.StructField("increment_s", T.IntegerType()),
        T.StructField("min_billed_s", T.IntegerType()),
    ]
)

SCHEMA_REGISTRY = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("header", T.StringType()),
    ]
)

# The schema generation of the merged log itself.
LOG_VERSION = 3

# Typed columns of a version-3 merged CSV line, in file order.
V3_FIELDS = (
    ("build", T.LongType()),
    ("defect_category", T.IntegerType()),
    ("test_case", T.LongType()),
    ("test_approach", T.IntegerType()),
    ("test_tool", T.StringType()),
    ("runtime_s", T.DoubleType()),
    ("cost_usd", T.DoubleType()),
    ("revision", T.StringType()),
    ("build_start", T.LongType()),
    ("build_duration", T.StringType()),
)
