"""Fixed schemas and feature lists shared by the batch and streaming jobs.

Nothing is inferred: every input is read against one of these schemas, and cells
bind to columns by position.
"""

from pyspark.sql import types as T

# Project record, in the column order of a project-tracker export.
PROJECT_ID = "projectid"
PROJECT_FEATURES = [
    "project_status",
    "percent_complete",
    "project_duration_days",
    "days_elapsed",
    "labor_estimated",
    "labor_actual",
    "labor_basesum",
    "teamcount",
    "taskcount",
]
PROJECT_COLUMNS = [PROJECT_ID] + PROJECT_FEATURES

# Spark type of each project column. projectid is 64-bit: ids exceed 32 bits in
# large exports.
PROJECT_TYPES = {
    "projectid": T.LongType(),
    "project_status": T.IntegerType(),
    "percent_complete": T.DoubleType(),
    "project_duration_days": T.IntegerType(),
    "days_elapsed": T.DoubleType(),
    "labor_estimated": T.DoubleType(),
    "labor_actual": T.DoubleType(),
    "labor_basesum": T.DoubleType(),
    "teamcount": T.IntegerType(),
    "taskcount": T.IntegerType(),
}
PROJECT_SCHEMA = T.StructType([T.StructField(c, PROJECT_TYPES[c]) for c in PROJECT_COLUMNS])

# House record. These are the wire names of listing messages; the spelling
# (mediumIncome, averageOccupation) is part of the message format.
HOUSE_FEATURES = [
    "mediumIncome",
    "houseAge",
    "numberOfRooms",
    "numberOfBedrooms",
    "population",
    "averageOccupation",
    "latitude",
    "longitude",
]
HOUSE_LABEL = "price"
HOUSE_COLUMNS = HOUSE_FEATURES + [HOUSE_LABEL]
# Count-like fields that the house record holds as 32-bit integers, truncated.
HOUSE_INT_FIELDS = ["houseAge", "numberOfRooms", "numberOfBedrooms"]

# Sale history as recorded: eight double features and an integer price.
HOUSE_HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in HOUSE_FEATURES]
    + [T.StructField(HOUSE_LABEL, T.IntegerType())]
)

# House record after normalisation: three truncated integer counts, price as double.
HOUSE_RECORD_TYPES = {
    c: (T.IntegerType() if c in HOUSE_INT_FIELDS else T.DoubleType()) for c in HOUSE_FEATURES
}
HOUSE_RECORD_TYPES[HOUSE_LABEL] = T.DoubleType()

# Columns of a message-topic record, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
# A record's identity: copies of one record agree on these and on every other column.
MESSAGE_KEY = ["topic", "partition", "offset"]

# Topic that carries new listings.
LISTINGS_TOPIC = "listings.incoming"
