"""Column names and schemas shared by the batch and streaming jobs."""

from pyspark.sql import types as T

# The 15 columns of a cleaned flight record, in file order.
FLIGHT_COLUMNS = (
    "Year", "FlightDate", "Carrier", "Flights", "Origin", "Dest", "AirlineId",
    "DepTime", "DepDelayMinutes", "ArrTime", "ArrDelayMinutes", "DayOfWeek",
    "FlightNum", "UniqueCarrier", "ArrDelay",
)

# The stream carries the cleaned fields without Year.
STREAM_FIELDS = FLIGHT_COLUMNS[1:]

# Typed form of a cleaned flight record; columns not listed stay strings.
INTEGER_COLUMNS = ("Year", "DepTime", "ArrTime", "DayOfWeek")
DOUBLE_COLUMNS = ("Flights", "DepDelayMinutes", "ArrDelayMinutes", "ArrDelay")
DATE_COLUMNS = ("FlightDate",)

# Rows as delivered by a message topic source (the Kafka source schema).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
